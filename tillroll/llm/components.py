"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import checkpoint_root


def _lowest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (its smallest reachable node) for every node that has a link.

    ``links`` holds two columns ``a`` and ``b`` of node numbers.  Each round
    ties a node's larger neighbours to its smallest one, then its smaller
    neighbours; rounds needed grow with the logarithm of the graph's size.
    """
    checkpoint_root(links.sparkSession)
    # Each row points from a larger node to a smaller one.
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while not stars.isEmpty():
        both = stars.union(stars.select("b", "a"))
        low = _lowest(both).select("a", F.least("a", "low").alias("low"))
        outer = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct().checkpoint()
        low = _lowest(outer)
        inner = outer.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = inner.union(low.select("a", F.col("low").alias("b"))).distinct().checkpoint()
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )

"""Mixing sources to target weights by entropy balancing.

Every source has a target number of words, and every language is to keep its
words where the sources allow it.  These constraints overlap.  Among all ways to
take documents more or less often, the one closest to the corpus itself (least
relative entropy over words) tilts a document's rate exponentially by the dual
variables of its source and of its language.  The duals solve a convex problem by
Newton's method, with sums over the whole corpus in each step.  Rates are then
rounded into whole copies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.groups import stored
from tillroll.llm.texts import WORD_PATTERN
from tillroll.session import new_work_dir, read_table

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: No document is taken more often.
MOST_COPIES = 3
NEWTON_STEPS = 60
#: Languages with a smaller share of all words, and documents without one, count as one language.
LEAST_SHARE = 0.01
#: A language tilted by a factor of e may miss its words by this share.  Sources meet their targets exactly.
SLACK = 0.05
#: Duals beyond this give a rate of 0 or MOST_COPIES.
FURTHEST = 50.0
BINS = 4096
CORRECTIONS = 3


def word_count(text: str) -> Column:
    """Number of words of a text column; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long"), F.lit(0).cast("long"))


def source_targets(sources: DataFrame) -> DataFrame:
    """Adds the rank and target to ``source`` and ``source_size``: a share by weight of all words, at most MOST_COPIES times its own.

    What sources cannot take is shared among the others by weight.
    """
    order = Window.orderBy(F.asc_nulls_last("source"))
    sources = sources.withColumn("rank", F.row_number().over(order) - 1)
    weights = F.array(*map(F.lit, WEIGHTS))
    sources = sources.withColumn("weight", weights[F.col("rank") % len(WEIGHTS)]).withColumn("most", MOST_COPIES * F.col("source_size"))
    # Sources fill up in order of most / weight.  ``level`` is the words per unit of weight if all before are full.
    order = Window.orderBy(F.col("most") / F.col("weight"), "rank")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))) / F.sum("weight").over(after)
    sources = sources.withColumn("level", level)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))
    return (
        sources.withColumn("level", F.first(fits, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        .withColumn("target", F.least(F.col("most").cast("double"), F.col("level") * F.col("weight")))
        .drop("weight", "most", "level")
    )


def _rates(duals: np.ndarray) -> np.ndarray:
    """Rates from 0 to MOST_COPIES; 1 where the dual is 0."""
    return MOST_COPIES / (1 + (MOST_COPIES - 1) * np.exp(-duals))


def _tilted(words: np.ndarray, target: np.ndarray, tilts: np.ndarray) -> np.ndarray:
    """Rates by source and language at which each source meets its target, given the duals of the languages.

    Each source has one unknown, its own dual: Newton's steps, halved brackets where they lead astray.
    """
    low, dual, high = (np.full(len(target), x) for x in (-FURTHEST, 0.0, FURTHEST))
    for _ in range(NEWTON_STEPS):
        rates = _rates(dual[:, None] + tilts)
        gap = target - (words * rates).sum(axis=1)
        low, high = np.where(gap > 0, dual, low), np.where(gap > 0, high, dual)
        slope = (words * rates * (1 - rates / MOST_COPIES)).sum(axis=1)
        step = dual + np.divide(gap, slope, out=np.full(len(gap), np.inf), where=slope > 0)
        dual = np.where((step >= low) & (step <= high), step, (low + high) / 2)
    return _rates(dual[:, None] + tilts)


def _by_source(tilts: np.ndarray, result: Callable) -> Callable:
    """For mapInPandas: ``result`` of the sources' ranks, words by language and rates."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                words = np.stack(batch["words"]).astype(float)
                yield result(batch["rank"], words, _tilted(words, batch["target"].to_numpy(), tilts))

    return run


def _sums(_: pd.Series, words: np.ndarray, rates: np.ndarray) -> pd.DataFrame:
    """Words taken of each language, then their derivatives by the languages' duals, sources keeping to their targets."""
    slopes = words * rates * (1 - rates / MOST_COPIES)
    total = slopes.sum(axis=1, keepdims=True)
    shares = np.divide(slopes, total, out=np.zeros_like(slopes), where=total > 0)
    sums = np.concatenate([(words * rates).sum(axis=0), (np.diag(slopes.sum(axis=0)) - shares.T @ slopes).ravel()])
    return pd.DataFrame({"place": np.arange(len(sums)), "value": sums})


def _listed(rank: pd.Series, _: np.ndarray, rates: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({"rank": rank, "rates": list(rates)})


def balanced_rates(sources: DataFrame) -> DataFrame:
    """rank and ``rates``, one for each language: how often documents are taken.

    ``sources`` has rank, target and ``words`` by language.  Each Newton step sums
    over all sources where they lie; only sums by language reach the driver.
    """
    corpus = sources.select(F.posexplode("words")).groupBy("pos").agg(F.sum("col")).orderBy("pos").collect()
    wanted = np.array([max(words, 1) for _, words in corpus], dtype=float)
    n = len(wanted)
    tilts = np.zeros(n)
    for _ in range(NEWTON_STEPS if n > 1 else 0):
        sums = sources.mapInPandas(_by_source(tilts, _sums), "place int, value double").groupBy("place").agg(F.sum("value"))
        sums = np.array([value for _, value in sorted(sums.collect())])
        gradient = sums[:n] - wanted + SLACK * wanted * tilts
        step = np.linalg.solve(sums[n:].reshape(n, n) + np.diag(SLACK * wanted), gradient)
        # Far from the solution a full step may overshoot.
        tilts = tilts - step / max(1.0, abs(step).max())
        if abs(step).max() < 1e-6:
            break
    return sources.mapInPandas(_by_source(tilts, _listed), "rank int, rates array<double>")


def _large_languages(sizes: DataFrame) -> list[str]:
    """Languages with LEAST_SHARE of all words or more, so 100 at most."""
    total = sizes.agg(F.sum("size")).first()[0] or 0
    words = sizes.where("lang IS NOT NULL").groupBy("lang").agg(F.sum("size").alias("words"))
    return [lang for lang, _ in words.where((F.col("words") > 0) & (F.col("words") >= LEAST_SHARE * total)).orderBy("lang").collect()]


def mix_sources(docs: DataFrame) -> DataFrame:
    """doc_id, source, size, source_size, target, copies and taken for every row of ``docs``.

    Documents without words get copies like others but add nothing.  Rows
    without a source form a source of their own, the last.  Rare languages
    and rows without one are balanced together.
    """
    work = new_work_dir(docs.sparkSession, "mixing")
    sizes = stored(
        docs.select("doc_id", "source", "lang", word_count("text").alias("size"), F.monotonically_increasing_id().alias("row")), f"{work}/sizes"
    )
    languages = _large_languages(sizes)
    # Place of a document's language; 0 for all that are balanced together.
    place = F.array_position(F.array(*map(F.lit, languages)).cast("array<string>"), F.col("lang"))
    sizes = sizes.withColumn("place", F.coalesce(place, F.lit(0)).cast("int")).drop("lang")
    words = F.array(*(F.sum(F.when(F.col("place") == k, F.col("size")).otherwise(0)) for k in range(len(languages) + 1)))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), words.alias("words"))
    sources = stored(source_targets(sources), f"{work}/sources")
    rates = stored(sources.join(balanced_rates(sources), "rank"), f"{work}/rates").withColumnRenamed("source", "name")
    rated = (
        sizes.join(rates, F.col("source").eqNullSafe(F.col("name"))).drop("name")
        .withColumn("rate", F.get("rates", "place")).withColumn("place_size", F.get("words", "place")).drop("rates", "words")
        .withColumn("order", F.xxhash64("doc_id")).withColumn("bin", F.pmod("order", F.lit(BINS)))
        # Rates reach the next whole number only up to rounding errors.
        .withColumn("whole", F.floor(F.col("rate") + 1e-9))
    )
    # Documents in random order get one copy more until these make up the fraction of the rate.
    # Running sums go through bins, so no source is ever in one task.
    bins = rated.groupBy("rank", "place", "bin").agg(F.sum("size").alias("words"))
    ahead = Window.partitionBy("rank", "place").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = stored(bins.select("rank", "place", "bin", F.coalesce(F.sum("words").over(ahead), F.lit(0)).alias("ahead")), f"{work}/bins")
    within = Window.partitionBy("rank", "place", "bin").orderBy("order", "doc_id", "size", "row")
    middle = F.col("ahead") + F.sum("size").over(within) - F.col("size") / 2
    more = middle <= (F.col("rate") - F.col("whole")) * F.col("place_size")
    plan = stored(
        rated.join(bins, ["rank", "place", "bin"]).withColumn("copies", (F.col("whole") + more.cast("int")).cast("int"))
        .select("row", "doc_id", "source", "rank", "size", "source_size", "target", "copies"),
        f"{work}/plan",
    )
    for k in range(CORRECTIONS):
        plan = _corrected(plan, f"{work}/correction{k}")
    return plan.select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def _corrected(plan: DataFrame, path: str) -> DataFrame:
    """Add or take away one copy in each source, of the document that brings it closest to its target."""
    gaps = plan.groupBy("rank").agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("gap"))
    # One row per source.  Read back from a file its size is known, so documents are not shuffled by source.
    gaps = stored(gaps, f"{path}-gaps")
    gap, size, copies = F.col("gap"), F.col("size"), F.col("copies")
    able = F.when(gap > 0, copies < MOST_COPIES).otherwise(copies > 0) & (size > 0) & (size < 2 * F.abs(gap))
    best = F.min(F.struct(F.abs(F.abs(gap) - size).alias("left"), F.col("doc_id"), F.col("row"), F.signum(gap).cast("int").alias("change")))
    changes = stored(plan.join(gaps, "rank").where(able).groupBy("rank").agg(best.alias("best")).select("best.row", "best.change"), path)
    return plan.join(changes, "row", "left").withColumn("copies", copies + F.coalesce("change", F.lit(0))).drop("change")


def copies_of_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with each document repeated as often as the mix takes it; documents without words go."""
    taken = mix_sources(docs).where("copies > 0 AND size > 0")
    plan = taken.groupBy(F.col("doc_id").alias("__doc")).agg(F.max("copies").alias("__copies"))
    repeated = docs.join(plan, docs["doc_id"].eqNullSafe(plan["__doc"]))
    return repeated.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies")))).select(*docs.columns)


def mixing_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Size, source target and words taken for every document."""
    mixed = mix_sources(read_table(spark, sf_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")

"""Near-duplicate embeddings by cross-polytope hashing after fast Hadamard rotations.

A rotation (three rounds of random signs and a Hadamard transform) sends a unit
vector near one of the axes; the nearest signed axis is its hash.  Each table
joins two hashes and also tries the next best ones, so similar vectors meet in a
bucket.  Vectors are compared exactly inside buckets, large buckets in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.groups import compare, in_blocks, lowest_reachable, shared_counts, stored
from tillroll.llm.texts import mix
from tillroll.session import new_work_dir, read_table

MIN_COSINE = 0.9
#: Tables and buckets tried in each.  Measured recall of random pairs at cosine 0.9 is over 0.99.
TABLES = 8
PROBES = ((0, 0), (0, 1), (1, 0))
BLOCK = 500


def hadamard(x: np.ndarray) -> np.ndarray:
    """Hadamard transform of each row, whose length is a power of two."""
    rows, size = x.shape
    step = 1
    while step < size:
        x = x.reshape(rows, -1, 2, step)
        x = np.concatenate([x[:, :, :1] + x[:, :, 1:], x[:, :, :1] - x[:, :, 1:]], axis=2)
        step *= 2
    return x.reshape(rows, size) / np.sqrt(size)


def nearest_axes(x: np.ndarray, seed: int) -> np.ndarray:
    """The two signed axes nearest to each row after a random rotation."""
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], size=(3, x.shape[1]))
    for sign in signs:
        x = hadamard(x * sign)
    best = np.argsort(-np.abs(x), axis=1, kind="stable")[:, :2]
    return 2 * best + (np.take_along_axis(x, best, axis=1) > 0)


def buckets(vectors: np.ndarray) -> np.ndarray:
    """Bucket numbers of each row, PROBES for every table."""
    size = 1 << max(1, int(vectors.shape[1] - 1).bit_length())
    x = np.zeros((len(vectors), size))
    x[:, : vectors.shape[1]] = vectors
    found = []
    for table in range(TABLES):
        first, second = nearest_axes(x, 2 * table), nearest_axes(x, 2 * table + 1)
        for a, b in PROBES:
            place = ((table * 2 * size + first[:, a]) * 2 * size + second[:, b]).astype(np.uint64)
            found.append(mix(place + (np.uint64(vectors.shape[1]) << np.uint64(40))).view(np.int64))
    return np.stack(found, axis=1)


def _add_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = np.array(batch["vector"].value_lengths())
        for size in np.unique(lengths):
            part = batch.filter(pa.array(lengths == size))
            vectors = part["vector"].flatten().to_numpy().reshape(-1, size)
            largest = np.abs(vectors).max(axis=1, keepdims=True)
            vectors = vectors / largest
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            lists = lambda x: pa.ListArray.from_arrays(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32), x.ravel())
            yield pa.RecordBatch.from_arrays(
                [part["node"], part["copies"], lists(vectors), lists(buckets(vectors))], names=["node", "copies", "vector", "paths"]
            )


def _links(rows: pa.Table) -> list[tuple]:
    """Links of each vector first found in this bucket, and the smallest vector they lead to."""
    node, copies, block = (rows[c].to_numpy() for c in ("node", "copies", "block"))
    vectors = rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    linked = vectors @ vectors.T >= MIN_COSINE
    np.fill_diagonal(linked, False)
    if rows["i"][0].as_py() != rows["j"][0].as_py():
        linked &= block[:, None] != block
    some = np.flatnonzero(linked.any(axis=1))
    if not len(some):
        return []
    linked, node, copies = linked[np.ix_(some, some)], node[some], copies[some]
    # A pair counts in the first of the buckets that it shares.
    paths = rows["paths"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)[some]
    path = rows["path"][0].as_py()
    first = linked & (shared_counts([np.unique(p[p < path]) for p in paths]) == 0)
    return [(node, (first @ copies.astype(np.float64)).astype(np.int64), lowest_reachable(linked, node))]


def similar_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``vectors`` (vec_id, embedding).

    Vectors that are NULL, zero or hold NULL or non-finite numbers link with
    nothing, nor do rows without a vec_id.  Vectors of different lengths don't link.
    """
    work = new_work_dir(vectors.sparkSession, "embedding-dedup")
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    usable = F.col("vec_id").isNotNull() & F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("vector", F.when(usable, F.col("vector")))
    # Equal vectors are one node, named by the smallest id and counted by their number.
    equal = rows.where("vector IS NOT NULL").groupBy("vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    nodes = stored(equal.mapInArrow(_add_buckets, "node long, copies long, vector array<double>, paths array<long>"), f"{work}/nodes")
    entries = nodes.select("node", F.explode("paths").alias("path"))
    sizes = entries.groupBy("path").agg(F.count("*").alias("size")).where("size > 1")
    sizes = stored(sizes.select("path", F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks")), f"{work}/sizes")
    met = in_blocks(entries.join(sizes, "path")).join(nodes, "node")
    found = stored(compare(met, _links, "node long, links long, lowest long"), f"{work}/found")
    parts = connected_components(found.select(F.col("node").alias("a"), F.col("lowest").alias("b")))
    groups = (
        equal.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(parts, "node", "left")
        .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    )
    groups = stored(groups, f"{work}/groups")
    result = rows.join(groups, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
    return result.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def embedding_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and component of every embedding, whatever its label."""
    return similar_vectors(read_table(spark, sf_dir, "embeddings"))

"""Near-duplicate documents by a set similarity join over chosen paths.

Documents are sets of word shingles.  A tree sends each document down branches
that are named by selected min-hashes of its set, so similar documents tend to
meet in the same node.  Large nodes branch again, small ones are compared
exhaustively on short sketches, and several independent trees run to reach the
wanted recall.  Every link is confirmed on the full sets, and no node lists all its
pairs: a first pass confirms the best earlier partner of each document.  A second
one brings together the sets of documents that still have likely partners in
other components, and compares them where they lie.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.groups import KEY, compare, in_blocks, lowest_reachable, shared_counts, stored
from tillroll.llm.texts import mix, text_function, window_hashes, word_hashes
from tillroll.operators.joins import possibly_named
from tillroll.session import new_work_dir, read_table


@dataclass(frozen=True)
class Join:
    """Parameters of the join."""

    shingle: int = 5
    #: Least intersection in percent of the union.
    percent: int = 80
    #: Min-hashes of a document; each tree's root branches on one of the first ``trees``.
    hashes: int = 64
    trees: int = 8
    #: Branches of a document in a node that is too large to compare.
    branches: int = 2
    #: Nodes with more documents branch again, up to ``depth`` times.
    node: int = 4000
    depth: int = 3
    #: Documents in a block; a task compares two blocks at most.
    block: int = 500
    #: Agreeing sketch bytes in percent from which a pair is confirmed on the full sets.
    sketch_percent: int = 60


def shingle_set(text: str | None, shingle: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles; shorter texts are one shingle."""
    words = word_hashes((text or "").encode().lower())
    return np.unique(window_hashes(words, min(shingle, len(words)))) if len(words) else words


def _min_hashes(values: np.ndarray, count: int) -> np.ndarray:
    factors = mix(np.arange(1, count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
    low = np.full(count, np.iinfo(np.uint64).max)
    for at in range(0, len(values), 4096):
        low = np.minimum(low, (values[at : at + 4096, None] * factors).min(axis=0))
    return (low >> np.uint64(32)).astype(np.uint32).view(np.int32)


def signature(join: Join):
    """Column function of a text: size of its set, digest of the set, min-hashes and a sketch of a byte each."""

    def build():
        def row(text: str | None) -> tuple:
            values = shingle_set(text, join.shingle)
            if not len(values):
                return 0, None, None, None
            low = _min_hashes(values, join.hashes)
            sketch = (mix(low.astype(np.uint64)) & np.uint64(255)).astype(np.uint8).tobytes()
            return len(values), blake2b(values.tobytes(), digest_size=16).digest(), low, sketch

        return row

    return text_function(build, "n_shingles long, digest binary, low array<int>, sketch binary")


def meeting_nodes(docs: DataFrame, join: Join, work: str) -> DataFrame:
    """Where at least two documents meet: path, blocks (how many the tree's node is cut into) and node (the document)."""
    roots = [F.xxhash64(F.lit(k), F.col("low")[k]) for k in range(join.trees)]
    level = docs.select("node", F.explode(F.array(*roots)).alias("path"))
    leaves = None
    for depth in range(join.depth + 1):
        level = stored(level, f"{work}/level{depth}")
        sizes = stored(level.groupBy("path").agg(F.count("*").alias("size")).where("size > 1"), f"{work}/sizes{depth}")
        sized = level.join(sizes, "path")
        done = sized if depth == join.depth else sized.where(F.col("size") <= join.node)
        done = done.select("path", F.ceil(F.col("size") / join.block).cast("int").alias("blocks"), "node")
        leaves = done if leaves is None else leaves.union(done)
        if depth == join.depth or sizes.where(F.col("size") > join.node).isEmpty():
            return leaves
        # The same hashes are selected for all documents of a node: those with the smallest hash of path and position.
        order = F.array_sort(F.transform(F.sequence(F.lit(0), F.lit(join.hashes - 1)), lambda k: F.struct(F.xxhash64("path", k).alias("h"), k.alias("k"))))
        chosen = sizes.where(F.col("size") > join.node).select("path", F.slice(order, 1, join.branches)["k"].alias("chosen"))
        level = (
            level.join(chosen, "path").join(docs.select("node", "low"), "node")
            .select("node", F.explode(F.transform("chosen", lambda k: F.xxhash64("path", k, F.col("low")[k]))).alias("path"))
        )


def _partners(rows: pa.Table, join: Join, of: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each row: earlier rows with another ``of``, fitting size and like sketch, and how far they agree."""
    node, size, block = (rows[c].to_numpy() for c in ("node", "n_shingles", "block"))
    sketch = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint8).reshape(len(rows), -1)
    across = rows["i"][0].as_py() != rows["j"][0].as_py()
    for k in range(len(rows)):
        fits = (node < node[k]) & (of != of[k])
        fits &= 100 * np.minimum(size, size[k]) >= join.percent * np.maximum(size, size[k])
        if across:
            fits &= block != block[k]
        at = np.flatnonzero(fits)
        if len(at):
            agree = (sketch[at] == sketch[k]).sum(axis=1)
            good = 100 * agree >= join.sketch_percent * sketch.shape[1]
            if good.any():
                yield k, at[good], agree[good]


def _best_partners(join: Join):
    def work(rows: pa.Table) -> list[tuple]:
        node = rows["node"].to_numpy()
        best = [(k, at[agree.argmax()]) for k, at, agree in _partners(rows, join, node)] if len(rows) > 1 else []
        return [tuple(node[list(x)] for x in zip(*best))] if best else []

    return work


def _unsettled(join: Join):
    """Rows with a likely partner in another component."""

    def work(rows: pa.Table) -> list[tuple]:
        component = rows["component"].to_numpy()
        if (component == component[0]).all():
            return []
        open_ = np.zeros(len(rows), dtype=bool)
        for k, at, _ in _partners(rows, join, component):
            open_[k] = True
            open_[at] = True
        return [tuple(rows[c].to_numpy()[open_] for c in (*KEY, "node"))] if open_.any() else []

    return work


def _linked(join: Join):
    """Ties each document to the smallest one that links within its group of rows lead to."""

    def work(rows: pa.Table) -> list[tuple]:
        node = rows["node"].to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in rows["set"].to_pylist()]
        size = np.array([len(x) for x in sets])
        shared = shared_counts(sets)
        linked = 100 * shared >= join.percent * (size[:, None] + size - shared)
        lowest = lowest_reachable(linked, node)
        tied = lowest != node
        return [(node[tied], lowest[tied])] if tied.any() else []

    return work


def packed_set(join: Join):
    """Column function of a text: its set as 64-bit integers in order."""
    return text_function(lambda: lambda text: (shingle_set(text, join.shingle).tobytes(),), "set binary")


def confirmed(pairs: DataFrame, docs: DataFrame, join: Join, work: str) -> DataFrame:
    """The pairs a, b whose full sets are similar enough."""
    texts = stored(possibly_named(docs, "doc_id", pairs.select(F.explode(F.array("a", "b")))), f"{work}-texts")
    both = (
        pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("left")), "a")
        .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("right")), "b")
    )

    def similar(row: dict) -> tuple:
        a, b = shingle_set(row["left"], join.shingle), shingle_set(row["right"], join.shingle)
        shared = len(np.intersect1d(a, b, assume_unique=True))
        return (100 * shared >= join.percent * (len(a) + len(b) - shared),)

    linked = text_function(lambda: similar, "linked boolean")(F.struct("left", "right"))
    return both.select("a", "b", linked["linked"].alias("linked")).where("linked").select("a", "b")


def near_duplicates(docs: DataFrame, join: Join = Join()) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``docs`` (doc_id, text).

    component_id is the smallest doc_id that links lead to.  Texts without words
    link with nothing.  Rows that share a doc_id count as one document.  A row
    without a doc_id is left alone: it has no component and is kept.
    """
    work = new_work_dir(docs.sparkSession, "near-dedup")
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    signed = stored(docs.select("doc_id", signature(join)("text").alias("s")).select("doc_id", "s.*"), f"{work}/signed")
    # Documents with equal sets are one node, named by the smallest id.
    nodes = stored(
        signed.where("doc_id IS NOT NULL AND n_shingles > 0").groupBy("digest")
        .agg(F.min("doc_id").alias("node"), *(F.first(c).alias(c) for c in ("n_shingles", "low", "sketch"))),
        f"{work}/nodes",
    )
    meetings = stored(in_blocks(meeting_nodes(nodes, join, work)), f"{work}/meetings")
    short = nodes.select("node", "n_shingles", "sketch")
    best = compare(meetings.join(short, "node"), _best_partners(join), "a long, b long").distinct()
    links = confirmed(stored(best, f"{work}/best"), docs, join, f"{work}/best")
    parts = connected_components(links)
    labelled = short.join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    unsettled = stored(
        compare(meetings.join(labelled, "node"), _unsettled(join), "path long, i int, j int, node long"), f"{work}/unsettled"
    )
    sets = stored(
        possibly_named(docs, "doc_id", unsettled.select("node"))
        .select(F.col("doc_id").alias("node"), packed_set(join)("text")["set"].alias("set")),
        f"{work}/sets",
    )
    more = compare(unsettled.join(sets, "node"), _linked(join), "a long, b long")
    parts = connected_components(parts.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))
    groups = stored(
        nodes.join(parts, "node", "left").select("digest", F.coalesce("component", "node").alias("component_id")), f"{work}/groups"
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (
        signed.select("doc_id", "n_shingles", "digest").join(groups, "digest", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


#: Documents are sets of two-word shingles in the report on the whole table.
PAIRS_OF_WORDS = Join(shingle=2)


def near_duplicate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Set size, component and verdict for every document."""
    return near_duplicates(read_table(spark, sf_dir, "documents"), PAIRS_OF_WORDS)

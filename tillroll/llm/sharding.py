"""Puts documents into shards of near equal size by a histogram sort.

Documents get a 64-bit sort key: its upper bits come from the text, so equal
texts lie side by side, its lower bits from the doc_id, so that even a large group
of copies can be cut.  Shards are ranges of that key.  Where they begin is found by
counting: each round adds up the exact bytes below candidate keys in every
partition, then tries new candidates between the closest two.  Only when every
boundary is close enough do the documents move, once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.groups import stored
from tillroll.session import new_work_dir, read_table

SHARDS = 8
#: Largest distance of a boundary from its place, as a share of a shard.
TOLERANCE = 0.001
#: Candidates tried for each boundary in a round.
PROBES = 15
#: A shard is sorted in parts of about this many bytes, each in a task of its own.
PART_BYTES = 1 << 28
#: Key bits that come from the doc_id.
ID_BITS = 24
LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1


def text_bytes(text: str) -> Column:
    """Bytes of a document in a file of lines: its text in UTF-8 and a line end.  NULL has no text."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def sort_key(text: str, doc_id: str) -> Column:
    """Documents in order of this key have equal texts side by side and are otherwise mixed."""
    low = (1 << ID_BITS) - 1
    return F.xxhash64(text).bitwiseAND(F.lit(~low)).bitwiseOR(F.xxhash64(doc_id).bitwiseAND(F.lit(low)))


def bytes_below(keys: DataFrame, probes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Exact bytes and rows of ``keys`` (key, size) whose key is below each of the sorted ``probes``, and in all, last."""
    bounds = np.array(probes, dtype=np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(len(bounds) + 1, dtype=np.int64), np.zeros(len(bounds) + 1, dtype=np.int64)
        for batch in batches:
            place = np.searchsorted(bounds, batch.column(0).to_numpy(), side="right")
            np.add.at(total, place, batch.column(1).to_numpy())
            rows += np.bincount(place, minlength=len(rows))
        used = np.flatnonzero(rows)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used]), pa.array(rows[used])], names=["place", "bytes", "rows"])

    found = keys.select("key", "size").mapInArrow(count, "place long, bytes long, rows long")
    sums = found.groupBy("place").agg(F.sum("bytes"), F.sum("rows")).toArrow()
    out = np.zeros((2, len(bounds) + 1), dtype=np.int64)
    if sums.num_rows:
        out[:, sums.column(0).to_numpy()] = [sums.column(1).to_numpy(), sums.column(2).to_numpy()]
    return np.cumsum(out[0]), np.cumsum(out[1])


def splitters(keys: DataFrame, parts: int, total: int, tolerance: float) -> list[int]:
    """Keys at which ``parts`` ranges of near equal bytes begin, but for the first.

    A boundary that no key brings within ``tolerance`` (a share of a part), as
    a document is larger than that, takes the closest key.
    """
    goals = [total * k / parts for k in range(1, parts)]
    # For each boundary the closest keys tried so far on both sides, with the bytes below them.
    low, high = [(LOWEST, 0)] * len(goals), [(HIGHEST, total)] * len(goals)
    allowed = tolerance * total / parts
    while True:
        probes = set()
        for goal, (a, below_a), (b, below_b) in zip(goals, low, high):
            if min(goal - below_a, below_b - goal) > allowed:
                probes |= {a + (b - a) * k // (PROBES + 1) for k in range(1, PROBES + 1)} - {a, b}
        if not probes:
            return sorted(a if goal - below_a <= below_b - goal else b for goal, (a, below_a), (b, below_b) in zip(goals, low, high))
        tried = sorted(probes)
        below, _ = bytes_below(keys, tried)
        for k, goal in enumerate(goals):
            at = int(np.searchsorted(below[:-1], goal, side="right"))
            if at > 0:
                low[k] = max(low[k], (tried[at - 1], int(below[at - 1])))
            if at < len(tried):
                high[k] = min(high[k], (tried[at], int(below[at])))


def sharded(docs: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE, part_bytes: int = PART_BYTES) -> DataFrame:
    """``docs`` with size (bytes), shard (from 0) and slot (place in the shard, from 0 without gaps).

    Bytes of shards differ by little more than ``tolerance``, or by the
    largest document.  Equal texts stay together unless a boundary cuts their
    group.  Rows that agree in text and doc_id are never cut.  Columns of
    ``docs`` with the names of the new ones are replaced.
    """
    spark = docs.sparkSession
    new = ("size", "shard", "slot")
    kept = [c for c in docs.columns if c.lower() not in new]
    keyed = docs.select(*kept, text_bytes("text").alias("size"), sort_key("text", "doc_id").alias("__key"))
    keys = stored(keyed.select(F.col("__key").alias("key"), "size"), new_work_dir(spark, "sharding") + "/keys")
    total = keys.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    # A shard has whole parts, so boundaries of shards are boundaries of parts too.
    each = max(1, -(-total // (shards * part_bytes)))
    bounds = splitters(keys, shards * each, total, tolerance / each)
    _, rows = bytes_below(keys, bounds)
    starts = [0, *rows[:-1].tolist()]
    first = [starts[k - k % each] for k in range(len(starts))]
    place = _part_of(bounds, [a - b for a, b in zip(starts, first)], each)
    dealt = keyed.withColumn("__place", place("__key")).repartition(len(starts), "__place.part")
    order = Window.partitionBy("__place.part").orderBy("__key", "doc_id")
    slot = F.col("__place.ahead") + F.row_number().over(order) - 1
    return dealt.select(*kept, "size", F.col("__place.shard").alias("shard"), slot.alias("slot"))


def _part_of(bounds: list[int], ahead: list[int], each: int):
    """Column function of a key: its part, the shard of that, and the rows of the shard before the part."""
    keys, before = np.array(bounds, dtype=np.int64), np.array(ahead, dtype=np.int64)
    fields = [pa.field("part", pa.int32()), pa.field("shard", pa.int32()), pa.field("ahead", pa.int64())]

    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            part = np.searchsorted(keys, batch.to_numpy(zero_copy_only=False), side="right")
            columns = [pa.array(part.astype(np.int32)), pa.array((part // each).astype(np.int32)), pa.array(before[part])]
            yield pa.StructArray.from_arrays(columns, fields=fields)

    return F.arrow_udf(find, "part int, shard int, ahead long")


def shard_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Size, digest and place of every document, in shards of near equal bytes."""
    placed = sharded(read_table(spark, sf_dir, "documents"))
    return placed.select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )

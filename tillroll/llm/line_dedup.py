"""Line deduplication: Bloom filters find suspects, one shuffle of suspects confirms them.

A first pass fills two Bloom filters, for keys of lines seen once and seen
again.  Only keys that the second filter holds are shuffled, as 128-bit
digests, to count the documents that have them and to pick the one that keeps
them.  A filter that is too small for a corpus only raises the number of
suspects; it never changes the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.groups import stored
from tillroll.llm.texts import text_function
from tillroll.operators.joins import with_hint
from tillroll.session import new_work_dir, read_table

MIN_CHARS = 20
MIN_DOCS = 3
# Bits of each filter, to be set to about ten for every distinct line; 2**26 bits take 8 MB.
FILTER_BITS = 26
PROBES = 3
SEGMENT_BYTES = 1 << 16


def line_key(line: bytes) -> bytes | None:
    """Digest of a line without outer white space and with A-Z in lower case; None for short lines."""
    key = line.strip().lower()
    if len(key) < MIN_CHARS or len(key) < 4 * MIN_CHARS and len(key.decode()) < MIN_CHARS:
        return None
    return blake2b(key, digest_size=16).digest()


def _keys(text: str | None) -> set[bytes]:
    return {k for line in (text or "").encode().split(b"\n") if (k := line_key(line))}


def _positions(keys: list[bytes], bits: int) -> np.ndarray:
    """Filter positions of each key, one row per key."""
    h = np.frombuffer(b"".join(keys), dtype="<u8").reshape(-1, 2)
    steps = np.arange(PROBES, dtype=np.uint64)
    return (h[:, :1] + steps * (h[:, 1:] | np.uint64(1))) >> np.uint64(64 - bits)


def _has(bitmap: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For each key whether all its positions are set."""
    return (bitmap[at >> np.uint64(3)] >> (7 - (at & np.uint64(7))).astype(np.uint8) & 1).all(axis=1)


def _set(bitmap: np.ndarray, at: np.ndarray) -> None:
    at = at.ravel()
    np.bitwise_or.at(bitmap, (at >> np.uint64(3)).astype(np.intp), np.uint8(128) >> (at & np.uint64(7)).astype(np.uint8))


def _fill(bits: int):
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Eight positions to a byte, as every task has filters of its own.
        once, twice = np.zeros(1 << (bits - 3), dtype=np.uint8), np.zeros(1 << (bits - 3), dtype=np.uint8)
        for batch in batches:
            keys = sorted(k for text in batch.column(0) for k in _keys(text.as_py()))
            if not keys:
                continue
            at = _positions(keys, bits)
            repeat = np.array([False, *(a == b for a, b in zip(keys, keys[1:]))])
            _set(twice, at[repeat | _has(once, at)])
            _set(once, at)
        yield from _segments(once, twice)

    return fill


def _segments(once: np.ndarray, twice: np.ndarray) -> Iterator[pa.RecordBatch]:
    for k, at in enumerate(range(0, len(once), SEGMENT_BYTES)):
        part = once[at : at + SEGMENT_BYTES]
        if part.any():
            yield pa.RecordBatch.from_pydict(
                {"segment": pa.array([k], pa.int32()), "once": [part.tobytes()], "twice": [twice[at : at + SEGMENT_BYTES].tobytes()]}
            )


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the tasks' filters: what two tasks have seen once has been seen twice."""
    merged: dict[int, list[np.ndarray]] = {}
    for batch in batches:
        for k, once, twice in zip(*(batch.column(i).to_pylist() for i in range(3))):
            a, b = np.frombuffer(once, np.uint8), np.frombuffer(twice, np.uint8)
            have = merged.setdefault(k, [np.zeros_like(a), np.zeros_like(b)])
            have[1] |= b | (have[0] & a)
            have[0] |= a
    for k, (_, twice) in merged.items():
        yield pa.RecordBatch.from_pydict({"segment": pa.array([k], pa.int32()), "twice": [twice.tobytes()]})


def seen_again(docs: DataFrame, bits: int = FILTER_BITS) -> np.ndarray:
    """The filter of keys that occur in more than one document; its size is fixed by ``bits``."""
    parts = docs.select("text").mapInArrow(_fill(bits), "segment int, once binary, twice binary")
    merged = parts.repartition("segment").mapInArrow(_merge, "segment int, twice binary")
    full = np.zeros(1 << (bits - 3), dtype=np.uint8)
    for row in merged.toLocalIterator():
        at = row.segment * SEGMENT_BYTES
        full[at : at + len(row.twice)] = np.frombuffer(row.twice, np.uint8)
    return full


def _suspects(shared, bits: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        twice = np.frombuffer(shared.value, np.uint8)
        for batch in batches:
            ids, keys = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = _keys(text.as_py())
                ids += [doc_id] * len(own)
                keys += own
            if keys:
                hit = _has(twice, _positions(keys, bits))
                found = pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(keys, pa.binary())], names=["doc_id", "key"])
                yield found.filter(pa.array(hit))

    return find


def lines_to_drop(docs: DataFrame, bits: int = FILTER_BITS) -> DataFrame:
    """For each document that loses lines: doc_id and the keys of those lines.

    A key found in at least MIN_DOCS documents stays only in the one with the
    largest doc_id.  Documents without a doc_id lose nothing and don't count.
    """
    spark = docs.sparkSession
    named = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    shared = spark.sparkContext.broadcast(seen_again(named, bits).tobytes())
    work = new_work_dir(spark, "line-dedup")
    named.mapInArrow(_suspects(shared, bits), "doc_id long, key binary").write.parquet(f"{work}/suspects")
    suspects = spark.read.parquet(f"{work}/suspects")
    (
        suspects.groupBy("key").agg(F.count_distinct("doc_id").alias("n"), F.max("doc_id").alias("keeper"))
        .where(F.col("n") >= MIN_DOCS).select("key", "keeper").write.parquet(f"{work}/repeated")
    )
    repeated = spark.read.parquet(f"{work}/repeated")
    return (
        suspects.join(repeated, "key").where("doc_id < keeper")
        .groupBy("doc_id").agg(F.collect_set("key").alias("keys"))
    )


def _without(value: dict) -> tuple:
    text, keys = value["text"] or "", value["keys"]
    if not keys:
        return text.count("\n") + 1, 0, text
    drop, lines = set(keys), text.encode().split(b"\n")
    kept = [line for line in lines if line_key(line) not in drop]
    return len(lines), len(lines) - len(kept), b"\n".join(kept).decode()


def without_lines(text: Column, keys: Column) -> Column:
    """Struct of n_lines, n_dropped and the text that is left."""
    build = text_function(lambda: _without, "n_lines long, n_dropped long, text string")
    return build(F.struct(text.alias("text"), keys.alias("keys")))


def drop_repeated_lines(docs: DataFrame, bits: int = FILTER_BITS, name: str = "left") -> DataFrame:
    """``docs`` with a struct column ``name``: n_lines, n_dropped and the remaining text.

    One row comes back for every row, also for a NULL text, which counts as one
    empty line, and for a text that loses all its lines, which becomes empty.
    Rows that share a doc_id are one document: its lines stay or go in all of them.
    Only documents that lose lines are shuffled.
    """
    drop = stored(lines_to_drop(docs, bits), new_work_dir(docs.sparkSession, "line-dedup") + "/drop")
    drop = drop.select(F.col("doc_id").alias("__doc"), F.col("keys").alias("__keys"))
    hinted = with_hint(docs, "doc_id", drop.select("__doc"), "__loses")
    changed = hinted.where("__loses").join(drop, F.col("doc_id") == F.col("__doc"), "left").drop("__doc")
    unchanged = hinted.where("NOT __loses").withColumn("__keys", F.lit(None).cast("array<binary>"))
    parts = [part.withColumn("__left", without_lines(F.col("text"), F.col("__keys"))) for part in (changed, unchanged)]
    return parts[0].union(parts[1]).select(*docs.columns, F.col("__left").alias(name))


def line_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Line counts and the digest of the text left, one row per document."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "left.n_lines", "left.n_dropped", F.sha2(F.col("left.text"), 256).alias("kept_sha256")
    )

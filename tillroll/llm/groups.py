"""Comparing rows that share a key where they lie, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What one task compares: a tree's node and two of its blocks.
KEY = ["path", "i", "j"]


def stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def in_blocks(meetings: DataFrame) -> DataFrame:
    """path, i, j, block and node: a large node's documents go to one task for each pair of blocks."""
    block = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda k: F.struct(F.least(k, "block").alias("i"), F.greatest(k, "block").alias("j")),
    )
    return meetings.withColumn("block", block).select("path", "block", "node", F.inline(pairs))


def compare(rows: DataFrame, work, ddl: str) -> DataFrame:
    """Apply ``work`` to the documents of each path, i and j; it returns lists of numpy columns."""
    dealt = rows.repartition(*KEY).sortWithinPartitions(*KEY)
    return dealt.mapInArrow(_by_group(work, ddl.split()[::2]), ddl)


def _by_group(work, names: list[str]):
    """Apply ``work`` to each run of rows with one key, however the rows are cut into batches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([batch[c].to_numpy() for c in KEY])
            starts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1), batch.num_rows]
            found = []
            for k, (at, end) in enumerate(zip(starts, starts[1:])):
                now = tuple(keys[:, at])
                if held and now != last:
                    found += work(pa.Table.from_batches(held))
                    held = []
                last = now
                part = batch.slice(at, end - at)
                if k == len(starts) - 2:
                    held.append(part)
                elif held or part.num_rows > 1:
                    found += work(pa.Table.from_batches([*held, part]))
                    held = []
            yield from _batch(found, names)
        if held:
            yield from _batch(work(pa.Table.from_batches(held)), names)

    return run


def _batch(found: list[tuple], names: list[str]) -> Iterator[pa.RecordBatch]:
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], names=names)


def shared_counts(sets: list[np.ndarray], at_once: int = 4096) -> np.ndarray:
    """Size of the intersection of every two different sets; the sets themselves have no repeats."""
    count = len(sets)
    shared = np.zeros((count, count), dtype=np.float32)
    owner = np.repeat(np.arange(count), [len(x) for x in sets])
    _, column, owners = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = owners > 1
    keep = common[column]
    owner, column = owner[keep], (np.cumsum(common) - 1)[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for low in range(0, int(common.sum()), at_once):
        a, b = np.searchsorted(column, [low, low + at_once])
        has = np.zeros((count, at_once), dtype=np.float32)
        has[owner[a:b], column[a:b] - low] = 1
        shared += has @ has.T
    return shared


def lowest_reachable(linked: np.ndarray, node: np.ndarray) -> np.ndarray:
    """For each row the smallest ``node`` that links of a symmetric matrix lead to."""
    lowest, before = node, None
    while before is None or (lowest != before).any():
        before = lowest
        lowest = np.minimum(before, np.where(linked, before, np.iinfo(np.int64).max).min(axis=1))
    return lowest

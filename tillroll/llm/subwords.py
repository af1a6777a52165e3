"""Subword features of many texts at once, for the classifiers."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from tillroll.llm.texts import mix, pieces, span_hashes, word_spans

BATCH_BYTES = 1 << 20
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[9:14] = 32


@dataclass
class Words:
    """The words of a batch of texts: the text each lies in, and its hashed features."""

    text: np.ndarray
    #: Features in order, and the word of each.
    feature: np.ndarray
    word: np.ndarray


def batches_of(texts: list[str | None]) -> Iterator[tuple[bytes, np.ndarray, np.ndarray]]:
    """Lower-cased texts joined to about BATCH_BYTES; where each part starts, and the number of its text."""
    parts: list[bytes] = []
    owners: list[int] = []
    size = 0
    for k, text in enumerate(texts):
        for piece in pieces((text or "").lower().encode()):
            parts.append(piece)
            owners.append(k)
            size += len(piece)
            if size >= BATCH_BYTES:
                yield _joined(parts, owners)
                parts, owners, size = [], [], 0
    if parts:
        yield _joined(parts, owners)


def _joined(parts: list[bytes], owners: list[int]) -> tuple[bytes, np.ndarray, np.ndarray]:
    starts = np.cumsum([0, *(len(p) + 1 for p in parts[:-1])])
    return b" ".join(parts), starts, np.array(owners)


def words_of(data: bytes, starts: np.ndarray, owners: np.ndarray, orders: tuple[int, ...], bits: int, whole: bool) -> Words:
    """Byte n-grams of every word with a space at both ends, so that affixes differ from inner parts; the whole word too if asked."""
    b = _PLAIN[np.frombuffer(b" " + data + b" ", dtype=np.uint8)]
    first, last = word_spans(b)
    text = owners[np.searchsorted(starts, first - 1, side="right") - 1]
    space = b == 32
    before = np.cumsum(space)
    number = np.cumsum(space[:-1] & ~space[1:]) - 1
    features, words = [], []
    for n in orders:
        count = len(b) - n + 1
        if count <= 0:
            continue
        h = np.full(count, n, dtype=np.uint64)
        for k in range(n):
            h = h * np.uint64(0x100000001B3) + b[k : k + count]
        inner = np.flatnonzero(before[n - 2 : n - 2 + count] == before[:count] - space[:count] + space[:count])
        inner = inner[~space[inner + 1]]
        features.append(h[inner] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - bits))
        words.append(number[inner])
    if whole:
        features.append(mix(span_hashes(b, first, last)) >> np.uint64(64 - bits))
        words.append(np.arange(len(first)))
    return Words(text, np.concatenate(features).astype(np.int64), np.concatenate(words))


def texts_function(build: Callable[[], Callable[[list], list]], ddl: str):
    """Like a function of one text, but called with all texts of a batch; returns a struct for each."""
    struct = T.StructType.fromDDL(ddl)
    arrow = to_arrow_type(struct)

    def many(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        work = build()
        for texts in batches:
            columns = work(texts.to_pylist())
            yield pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], fields=list(arrow))

    return F.arrow_udf(many, struct)


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept out of all training: the CRC-32 of its id as text leaves 2 when divided by 4."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def _labelled(rows: DataFrame, label: str) -> DataFrame:
    known = rows.select("doc_id", label).where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out())
    # A document with several labels keeps the smallest.
    return known.groupBy("doc_id").agg(F.min(label).alias(label))


def sampled_ids(rows: DataFrame, label: str, most: int) -> DataFrame:
    """At most ``most`` rows of doc_id and label outside the held-out part, picked by a hash of the id."""
    return _labelled(rows, label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)


def sampled_ids_of_each(rows: DataFrame, label: str, size: int) -> DataFrame:
    """Like ``sampled_ids``, but about ``size`` rows of each label, and all rows of labels that have no more."""
    known = _labelled(rows, label)
    counts = known.groupBy(label).agg(F.count("*").alias("__rows"))
    # The hash as a number from 0 to 1 picks rows where they lie, so a frequent label does not meet in one task.
    place = F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5
    return known.join(F.broadcast(counts), label).where(place * F.col("__rows") <= size).select("doc_id", label)

"""Helpers that work on one text at a time inside Arrow-batched functions.

Words are runs of anything but the six ASCII white-space characters, lines are
cut at ``\\n``.  Long texts are walked in pieces, so working memory stays small
next to the text itself.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
PIECE_BYTES = 1 << 20
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15


def text_function(build: Callable[[], Callable], ddl: str):
    """A Spark column function that applies a per-row Python function, batch by batch.

    ``build`` runs once per task and returns the function of the row's values;
    that returns a tuple with the fields of ``ddl`` (a struct).
    """
    struct = T.StructType.fromDDL(ddl)
    arrow = to_arrow_type(struct)

    def one(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        row = build()
        for texts in batches:
            yield _struct([row(x) for x in texts.to_pylist()], arrow)

    return F.arrow_udf(one, struct)


def _struct(rows: list[tuple], arrow: pa.StructType) -> pa.StructArray:
    columns = zip(*rows) if rows else [()] * arrow.num_fields
    fields = [arrow.field(i) for i in range(arrow.num_fields)]
    return pa.StructArray.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, fields)], fields=fields)


def pieces(data: bytes, size: int = PIECE_BYTES) -> Iterator[bytes]:
    """Consecutive parts of ``data`` of about ``size`` bytes, cut only at white space."""
    at = 0
    while at < len(data):
        cut = _SPACE.search(data, at + size)
        end = cut.start() if cut else len(data)
        yield data[at:end] if at or end < len(data) else data
        at = end


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        x = np.full(n, base, dtype=np.uint64)
        x[0] = 1
        out.append(np.cumprod(x, dtype=np.uint64))
    return out[0], out[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def word_spans(b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words in an array of bytes."""
    space = np.ones(len(b) + 2, dtype=bool)
    space[1:-1] = _IS_SPACE[b]
    edges = np.flatnonzero(space[1:] != space[:-1])
    return edges[::2], edges[1::2]


def span_hashes(b: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span's bytes: differences of one running polynomial."""
    up, down = _powers(1 << max(17, int(len(b)).bit_length()))
    run = np.zeros(len(b) + 1, dtype=np.uint64)
    np.cumsum((b.astype(np.uint64) + np.uint64(1)) * up[: len(b)], out=run[1:])
    return mix((run[ends] - run[starts]) * down[starts])


def word_hashes(data: bytes) -> np.ndarray:
    """64-bit hash of every word of a UTF-8 text, in order."""
    found = []
    for piece in pieces(data):
        b = np.frombuffer(piece, dtype=np.uint8)
        found.append(span_hashes(b, *word_spans(b)))
    return np.concatenate(found) if found else np.zeros(0, dtype=np.uint64)


def window_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every window of ``n`` consecutive words."""
    count = max(0, len(words) - n + 1)
    out = np.zeros(count, dtype=np.uint64)
    for k in range(n):
        out = mix(out * np.uint64(3) + words[k : k + count])
    return out

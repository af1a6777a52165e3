"""Quality rules: base counts and an n-gram likelihood ratio against a trusted target.

Two multinomials over hashed byte 4-grams are counted: one over trusted
documents, one over the whole corpus.  A text's score is the mean log ratio of
the two per n-gram, so length does not matter, and each document is kept or
rejected by one fixed threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.texts import text_function, window_hashes, word_hashes
from tillroll.operators.joins import possibly_named
from tillroll.session import read_table

BUCKET_BITS = 16
GRAM = 4
SYMBOLS = "#*$%&|<>"
MIN_SCORE = -0.6
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def gram_buckets(data: bytes) -> Iterator[np.ndarray]:
    """Buckets of all byte 4-grams of a text, in parts of bounded size."""
    step = 1 << 20
    for at in range(0, max(0, len(data) - GRAM + 1), step):
        part = data[at : at + step + GRAM - 1]
        for k in range(min(GRAM, len(part) - GRAM + 1)):
            n = (len(part) - k) // GRAM
            grams = np.frombuffer(part, dtype="<u4", count=n, offset=k)
            yield (grams * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per task: how often each bucket occurs in rows of the corpus and in those marked as trusted."""
    counts = np.zeros((2, 1 << BUCKET_BITS), dtype=np.int64)
    waiting: tuple[list, list] = ([], [])
    size = [0, 0]

    def flush(k: int) -> None:
        if waiting[k]:
            counts[k] += np.bincount(np.concatenate(waiting[k]), minlength=1 << BUCKET_BITS)
        waiting[k].clear()
        size[k] = 0

    for batch in batches:
        for text, trusted in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            for grams in gram_buckets((text or "").encode()):
                k = int(trusted)
                waiting[k].append(grams)
                size[k] += len(grams)
                if size[k] > 1 << 21:
                    flush(k)
    flush(0)
    flush(1)
    seen = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_arrays(
        [pa.array(seen.astype(np.int32)), pa.array(counts[0][seen]), pa.array(counts[1][seen])],
        names=["bucket", "corpus", "target"],
    )


def fit_log_ratio(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Log ratio target / corpus for every bucket; all zero when nothing is trusted.

    The corpus side covers every text of ``docs``, the target side every one
    whose doc_id is in ``trusted``, so that rare kinds of text are in both.
    """
    ids = trusted.select(F.col("doc_id").cast(docs.schema["doc_id"].dataType)).where("doc_id IS NOT NULL").distinct()
    # Only texts that may be trusted are joined, so the others are never shuffled.
    target = possibly_named(docs.select("doc_id", "text"), "doc_id", ids).join(ids, "doc_id")
    marked = docs.select("text", F.lit(False).alias("trusted")).union(target.select("text", F.lit(True)))
    per_task = marked.mapInArrow(_count_grams, "bucket int, corpus long, target long")
    # At most 2**BUCKET_BITS rows reach the driver, whatever the corpus holds.
    rows = per_task.groupBy("bucket").agg(F.sum("corpus"), F.sum("target")).toArrow()
    counts = np.zeros((2, 1 << BUCKET_BITS))
    if rows.num_rows:
        counts[:, rows.column(0).to_numpy()] = [rows.column(1).to_numpy(), rows.column(2).to_numpy()]
    corpus, target = counts
    if not target.sum():
        return np.zeros(1 << BUCKET_BITS, dtype=np.float32)
    # Each side is smoothed by one expected count per bucket of the corpus's own distribution.
    prior = (corpus + 1) / (corpus + 1).sum()
    target_p = (target + prior * len(prior) * 0.1) / (target.sum() + len(prior) * 0.1)
    return np.log(target_p / prior).astype(np.float32)


def repeated_words(words: np.ndarray) -> int:
    """Words lying in a window of three words that occurs at least twice."""
    windows = window_hashes(words, 3)
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    hit = np.isin(windows, twice)
    covered = np.zeros(len(words), dtype=bool)
    for k in range(3):
        covered[k : k + len(hit)] |= hit
    return int(covered.sum())


def quality_function(log_ratio: np.ndarray, min_score: float = MIN_SCORE):
    """Column function of a text: its counts, score and verdict (NULL counts as empty)."""

    def build():
        def row(text: str | None) -> tuple:
            text = text or ""
            data = text.encode()
            words = word_hashes(data)
            n = len(words)
            lines = [x for x in data.split(b"\n") if x.strip()]
            repeat = repeated_words(words)
            total, grams = 0.0, 0
            for part in gram_buckets(data):
                total += float(log_ratio[part].sum(dtype=np.float64))
                grams += len(part)
            score = total / grams if grams else 0.0
            failed = n < MIN_WORDS or 100 * repeat > MAX_REPEAT_PERCENT * n
            return (
                n,
                len(text) - sum(map(text.count, " \t\n\v\f\r")),
                sum(map(text.count, SYMBOLS)),
                len(lines) - len(set(lines)),
                repeat,
                failed,
                score,
                not failed and score >= min_score,
            )

        return row

    return text_function(
        build,
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
        " base_failed boolean, score double, kept boolean",
    )


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Ids labelled as good and not as toxic."""
    return labels.where("quality = 1 AND coalesce(toxic, 0) = 0").select("doc_id")


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, score and verdict for every document, one row per input row."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    ratio = fit_log_ratio(docs, trusted_ids(read_table(spark, sf_dir, "labels")))
    return docs.select("doc_id", quality_function(ratio)("text").alias("q")).select("doc_id", "q.*")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns unchanged."""
    ratio = fit_log_ratio(docs, trusted_ids(labels))
    return docs.where(quality_function(ratio)("text")["kept"])

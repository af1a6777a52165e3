"""Toxicity: bags of subwords, averaged embeddings and a softmax, trained together.

A bag is a window of neighbouring words, as a few words make a long text toxic.
Its embedding is the mean of the vectors of its words' character n-grams, so
misspelt words share most of theirs.  A text scores as its most toxic bag.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.subwords import Words, batches_of, held_out, sampled_ids, texts_function, words_of
from tillroll.session import read_table

ORDERS = (4, 5)
BITS = 18
SIZE = 8
WINDOW = 4
# Texts of a gradient step, and number of steps.
BATCH = 64
STEPS = 200
# Texts of each class that a feature is taken to be in besides those seen.
PRIOR = 5.0
#: Most labelled documents of each class that the classifier is fitted on, and their greatest length.
SAMPLE = 2_000
SAMPLE_CHARS = 100_000
THRESHOLD = 0.3
# Log-odds of a bag without known features, so that such texts and empty ones count as clean.
BIAS = -3.0


def _features(batch: tuple) -> Words:
    return words_of(*batch, ORDERS, BITS, False)


def best_bags(words: Words, value: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """For each text the highest mean value of a bag, and the first word of that bag (-1 without words)."""
    n = len(words.text)
    best, at = np.full(texts, -np.inf), np.full(texts, -1)
    if not n:
        return best, at
    total = np.concatenate([[0], np.cumsum(np.bincount(words.word, value[words.feature], n))])
    count = np.concatenate([[0], np.cumsum(np.bincount(words.word, minlength=n))])
    start = np.arange(n)
    # The last bags of a text end with it.
    end = np.minimum(start + WINDOW, np.searchsorted(words.text, words.text, side="right"))
    mean = (total[end] - total[start]) / np.maximum(count[end] - count[start], 3 * WINDOW)
    order = np.lexsort((-start, mean))
    best[words.text[order]], at[words.text[order]] = mean[order], start[order]
    return best, at


def class_ratio(texts: list[str], toxic: np.ndarray) -> np.ndarray:
    """Log ratio of how often toxic and other texts have each feature, drawn to 0 for rare ones."""
    have = np.zeros((2, 1 << BITS))
    for batch in batches_of(texts):
        words = _features(batch)
        pairs = np.unique((words.text[words.word] << BITS) + words.feature)
        for k in (0, 1):
            have[k] += np.bincount(pairs[toxic[pairs >> BITS] == k] & ((1 << BITS) - 1), minlength=1 << BITS)
    share = np.clip(toxic.mean(), 0.01, 0.99)
    return np.log((have[1] / share + PRIOR) / (have[0] / (1 - share) + PRIOR))


def train(texts: list[str], toxic: np.ndarray, seed: int = 7) -> np.ndarray:
    """Value of each feature for the toxic class, from labelled texts.

    Embeddings start along the softmax weights, as far as the classes differ in
    a feature.  Then both learn together by gradient steps, each on the most
    toxic bags of some texts.
    """
    if not len(texts):
        return np.zeros(1 << BITS, dtype=np.float32)
    rng = np.random.default_rng(seed)
    weights = rng.normal(0, 1, SIZE)
    weights /= np.linalg.norm(weights)
    vectors = rng.normal(0, 0.01, (1 << BITS, SIZE)) + class_ratio(texts, toxic)[:, None] * weights
    steps = np.full(1 << BITS, 1e-2)
    order = rng.permutation(len(texts))
    for low in range(0, STEPS * BATCH, BATCH):
        part = order[np.arange(low, low + min(BATCH, len(order))) % len(order)]
        for batch in batches_of([texts[k] for k in part]):
            words = _features(batch)
            value = vectors @ weights
            _, at = best_bags(words, value, len(part))
            start = at[words.text[words.word]]
            chosen = (words.word >= start) & (words.word < start + WINDOW)
            feature, owner = words.feature[chosen], words.text[words.word[chosen]]
            count = np.maximum(np.bincount(owner, minlength=len(part)), 3 * WINDOW)
            score = np.bincount(owner, value[feature], len(part)) / count
            error = 1 / (1 + np.exp(-np.clip(score + BIAS, -30, 30))) - toxic[part]
            slope = np.bincount(feature, (error / count)[owner], 1 << BITS)
            steps += slope**2
            gradient = slope @ vectors
            vectors -= 0.5 * (slope / np.sqrt(steps))[:, None] * weights
            weights -= 0.05 * gradient
    return (vectors @ weights).astype(np.float32)


def fit(docs: DataFrame, labels: DataFrame, most: int = SAMPLE) -> np.ndarray:
    """Train on at most ``most`` toxic and as many other documents that are not held out."""
    flags = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    ids = sampled_ids(flags.where("toxic = 1"), "toxic", most).union(sampled_ids(flags.where("toxic = 0"), "toxic", most))
    sample = docs.select("doc_id", "text").where(F.length("text") <= SAMPLE_CHARS).join(F.broadcast(ids), "doc_id").orderBy("doc_id", "text").toArrow()
    return train(sample["text"].to_pylist(), sample["toxic"].to_numpy())


def toxicity(value: np.ndarray):
    """Column function of a text: score from 0 to 1; NULL and empty texts score as a bag without features."""

    def build():
        def work(texts: list[str | None]) -> list[np.ndarray]:
            best = np.full(len(texts), -np.inf)
            for batch in batches_of(texts):
                np.maximum(best, best_bags(_features(batch), value, len(texts))[0], out=best)
            best[np.isneginf(best)] = 0
            return [1 / (1 + np.exp(-np.clip(best + BIAS, -30, 30)))]

        return work

    return texts_function(build, "score double")


def toxicity_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score and prediction for every document."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    score = toxicity(fit(docs, read_table(spark, sf_dir, "labels")))("text")["score"]
    scored = docs.select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))

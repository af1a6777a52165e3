"""Language identification with a linear-chain conditional random field over words.

Every word has a language of its own, so texts that switch languages are no
exception.  Words are described by their character trigrams (those at a word's
ends are its affixes) and by themselves, as a lexicon; the chance of a switch
between neighbours is learned too.  Forward-backward gives each word's
probabilities, and a text has the language that most of its words have.
"""

from __future__ import annotations

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.subwords import Words, batches_of, held_out, sampled_ids_of_each, texts_function, words_of
from tillroll.session import read_table

ORDERS = (3,)
BITS = 17
#: Words of a chain; longer texts are several chains.
CHAIN = 64
EPOCHS = 3
#: Documents that the field is fitted on, shared equally by all languages, but at least LEAST_SAMPLE
#: of each, and how much of each is read.  They are all the driver holds.
SAMPLE = 12_000
LEAST_SAMPLE = 50
SAMPLE_CHARS = 10_000
UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")


def _features(batch: tuple) -> Words:
    return words_of(*batch, ORDERS, BITS, True)


def word_scores(words: Words, weights: np.ndarray) -> np.ndarray:
    """Score of each language for each word: the sum of its features' weights."""
    n = len(words.text)
    return np.stack([np.bincount(words.word, w[words.feature], n) for w in weights], axis=1)


def chain_places(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chain and the place in it of each word; chains don't cross texts."""
    start = np.searchsorted(text, text)
    within = np.arange(len(text)) - start
    place = within % CHAIN
    return np.cumsum(place == 0) - 1, place


def forward_backward(scores: np.ndarray, switch: np.ndarray, chain: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each language for each word, and expected number of steps between languages."""
    k = scores.shape[1]
    shape = (int(chain[-1]) + 1, min(CHAIN, int(place.max()) + 1))
    emit = np.ones((*shape, k))
    there = np.zeros(shape, dtype=bool)
    emit[chain, place] = np.exp(np.clip(scores - scores.max(axis=1, keepdims=True), -60, 0))
    there[chain, place] = True
    move = np.exp(switch - switch.max())
    ahead, behind = np.empty_like(emit), np.ones_like(emit)
    ahead[:, 0] = emit[:, 0] / emit[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, shape[1]):
        ahead[:, t] = ahead[:, t - 1] @ move * emit[:, t]
        ahead[:, t] /= ahead[:, t].sum(axis=1, keepdims=True)
    for t in range(shape[1] - 2, -1, -1):
        back = (behind[:, t + 1] * emit[:, t + 1]) @ move.T
        behind[:, t] = np.where(there[:, t + 1, None], back / back.sum(axis=1, keepdims=True), 1)
    both = ahead * behind
    both /= both.sum(axis=2, keepdims=True)
    right = behind[:, 1:] * emit[:, 1:]
    # Each step's joint probabilities are left x move x right, over their sum.
    total = ((ahead[:, :-1] @ move) * right).sum(axis=2)
    left = np.where(there[:, 1:], 1 / total, 0)[..., None] * ahead[:, :-1]
    return both[chain, place], move * np.einsum("cti,ctj->ij", left, right)


def train(texts: list[str], language: np.ndarray, count: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Feature weights and switch scores from texts of known language, by scaled gradient steps on the likelihood.

    Chains run on from one text of the sample to the next, which shows the field
    how languages follow each other in mixed texts.
    """
    weights, switch = np.zeros((count, 1 << BITS)), np.zeros((count, count))
    steps, switch_steps = np.full_like(weights, 1e-3), np.full_like(switch, 1e-3)
    order = np.random.default_rng(seed).permutation(len(texts))
    for _ in range(EPOCHS):
        for low in range(0, len(order), 64):
            part = order[low : low + 64]
            for batch in batches_of([texts[k] for k in part]):
                words = _features(batch)
                if not len(words.text):
                    continue
                known = language[part][words.text]
                chain, place = chain_places(np.zeros(len(words.text), dtype=int))
                chance, moves = forward_backward(word_scores(words, weights), switch, chain, place)
                wrong = chance - np.eye(count)[known]
                for k in range(count):
                    slope = np.bincount(words.feature, wrong[words.word, k], 1 << BITS)
                    steps[k] += slope**2
                    weights[k] -= 0.3 * slope / np.sqrt(steps[k])
                inside = place[1:] > 0
                np.subtract.at(moves, (known[:-1][inside], known[1:][inside]), 1)
                switch_steps += moves**2
                switch -= 0.3 * moves / np.sqrt(switch_steps)
    return weights.astype(np.float32), switch


def sample_of(docs: DataFrame, most: int = SAMPLE) -> DataFrame:
    """doc_id, text and lang of about ``most`` documents that are not held out, with every language."""
    languages = docs.agg(F.count_distinct("lang")).first()[0]
    ids = sampled_ids_of_each(docs, "lang", max(LEAST_SAMPLE, most // max(1, languages)))
    texts = docs.where("text IS NOT NULL").select("doc_id", F.substring("text", 1, SAMPLE_CHARS).alias("text"))
    return texts.join(F.broadcast(ids), "doc_id")


def fit(docs: DataFrame, most: int = SAMPLE) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, feature weights and switch scores learned from a sample."""
    sample = sample_of(docs, most).orderBy("doc_id", "text").toArrow()
    names = sorted(set(sample["lang"].to_pylist()))
    language = np.array([names.index(x) for x in sample["lang"].to_pylist()], dtype=int)
    return names, *train(sample["text"].to_pylist(), language, len(names))


def text_languages(texts: list[str | None], names: list[str], weights: np.ndarray, switch: np.ndarray) -> tuple[list[str], np.ndarray]:
    """Language of each text and the share of its words that have it; ``und`` and 0 without letters."""
    total = np.zeros((len(texts), max(1, len(names))))
    for batch in batches_of(texts) if names else ():
        words = _features(batch)
        if len(words.text):
            chance, _ = forward_backward(word_scores(words, weights), switch, *chain_places(words.text))
            for k in range(len(names)):
                total[:, k] += np.bincount(words.text, chance[:, k], len(texts))
    letters = np.array([bool(names and text and _LETTER.search(text)) for text in texts], dtype=bool)
    share = np.where(letters, total.max(axis=1) / np.maximum(total.sum(axis=1), 1e-9), 0)
    return [names[k] if ok else UNKNOWN for k, ok in zip(total.argmax(axis=1), letters)], np.clip(share, 0, 1)


def language(model: tuple[list[str], np.ndarray, np.ndarray]):
    """Column function of a text: lang_pred and score."""
    return texts_function(lambda: lambda texts: text_languages(texts, *model), "lang_pred string, score double")


def language_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language and its score for every document."""
    docs = read_table(spark, sf_dir, "documents")
    found = language(fit(docs))("text")
    return docs.select("doc_id", held_out().alias("held_out"), found.alias("l")).select("doc_id", "held_out", "l.*")

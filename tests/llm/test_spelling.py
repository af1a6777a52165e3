"""Spelling variants against a comparison of all words.  All texts are made up for the test."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillroll.llm.spelling import Spelling, spelling_variants, word_counts


def near(a, b):
    """Whether one inserted, deleted or replaced letter makes ``b`` of ``a``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def brute_force(texts, spelling=Spelling()):
    lower = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    counts = Counter(w for t in lower for w in re.findall("[a-zÀ-ÿ]+", t))
    counts = {w: n for w, n in counts.items() if len(w) >= spelling.letters and n >= spelling.occurrences}
    rows = {}
    for word, n in counts.items():
        others = sorted((-counts[x], x) for x in counts if near(word, x))
        form = others[0][1] if others and -others[0][0] >= spelling.dominance * n else None
        rows[word] = form, n, len(others), counts[form] if form else None

    def root(word):
        return root(rows[word][0]) if rows[word][0] else word

    return {(word, row[0], root(word), *row[1:]) for word, row in rows.items()}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    bases = ["balloon", "hello", "aaaaa", "naïveté", "École", "seventeen", "abcde" * 40, "seventeenth"]
    words = []
    for base in bases:
        for _ in range(12):
            word = list(base)
            for _ in range(rng.randrange(4)):
                k = rng.randrange(len(word))
                word[k : k + 1] = rng.choice([[], ["e"], ["l"], [word[k], rng.choice("aelÉ")]])
            words += ["".join(word)] * rng.choice([1, 2, 3, 4, 9, 30])
    rng.shuffle(words)
    words = [w.upper() if rng.random() < 0.1 and w.isascii() else w for w in words]
    return [" ".join(words[k::20]) for k in range(20)] + [None, "", " \n", "$$ a$b 12", "tie..tie,TIER tier tier tied tied tied",
        "stone " * 30 + "stones " * 12 + "stonest " * 4 + "ab" * 101 + " " + ("ab" * 100 + " ") * 9 + ("ab" * 101 + " ") * 3 + ("ab" * 100 + "a ") * 3]


def test_variants_equal_a_comparison_of_all_words(spark, texts):
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int")
    found = spelling_variants(docs)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == brute_force(texts)
    assert any(r[1] and r[2] != r[1] for r in rows)


def test_short_words_and_other_limits(spark, texts):
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    with pytest.raises(ValueError):
        Spelling(dominance=1)
    limits = Spelling(letters=1, occurrences=1, dominance=3)
    assert {tuple(r) for r in spelling_variants(docs, limits).collect()} == brute_force(texts, limits)


def test_a_very_long_text_and_an_empty_table(spark):
    docs = spark.range(2).select(F.repeat(F.lit("colour color colour "), 200_000).alias("text"))
    assert {tuple(r) for r in word_counts(docs).collect()} == {("colour", 800_000), ("color", 400_000)}
    run = F.repeat(F.lit("xyz"), 30_000)
    found = spelling_variants(spark.range(10).select(F.when(F.col("id") < 3, F.concat(run, F.lit("é"))).otherwise(run).alias("text"))).collect()
    assert [(len(r.word), len(r.form or ""), len(r.root), r.n, r.n_near) for r in sorted(found)] == [(90_000, 0, 90_000, 7, 1), (90_001, 90_000, 90_000, 3, 1)]
    assert spelling_variants(docs.limit(0)).collect() == []

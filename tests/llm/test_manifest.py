"""The manifest against a tree built in plain Python.  All texts are made up for the test."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tillroll.llm.manifest import proofs, verified

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string, hash string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    doc_id, text, lang, source, n_chars = row[:5]
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def top(nodes):
    """The last node over ``nodes``, and for each of them the siblings before and after it on every level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, i in enumerate(at):
            run = nodes[i - i % 3 : i - i % 3 + 3]
            paths[k].append(("".join(run[: i % 3]), "".join(run[i % 3 + 1 :])))
            at[k] = i // 3
        nodes = [digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


def brute_force(rows):
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        own = sorted((r for r in rows if r[3] == source), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        trees.append((own, *top([leaf(r) for r in own])))
    root, above = top([t[1] for t in trees])
    out = []
    for (own, subroot, paths), up in zip(trees, above):
        for row, path in zip(own, paths):
            node = leaf((row[0], (row[1] or "").replace("\n", "") if row[1] is not None else None, *row[2:]))
            for before, after in path + up:
                node = digest(before, node, after)
            siblings = "".join(before + after for before, after in path + up)
            out.append((row[0], leaf(row), subroot, root, digest(siblings), node, node == root))
    return sorted(out, key=repr)


def sources_of(name, rng):
    """Source names of rows: one source holds most of them, or there are many, or only one."""
    return {
        "hot": lambda: rng.choice(["a"] * 8 + ["Z", "é", "", None, "ab"]),
        "many": lambda: f"s{rng.randrange(60)}",
        "one": lambda: "only",
    }[name]


@pytest.mark.parametrize("kind, count", [("hot", 300), ("many", 100), ("one", 82), ("one", 1), ("hot", 2)])
def test_proofs_equal_a_tree_in_plain_python(spark, kind, count):
    rng = random.Random(count)
    source = sources_of(kind, rng)
    texts = [None, "", "no end", "a\nb", "é\n", "1:x"]
    rows = [(3 * k, rng.choice(texts), rng.choice([None, "en"]), source(), rng.choice([None, k]), "x", "y") for k in range(count)]
    if kind == "hot":
        rows += [rows[0], rows[0], (None, "without id", None, "a", 1, "x", "y")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = verified(docs.withColumn("now", F.replace("text", F.lit("\n"), F.lit(""))), "now")
    assert sorted(map(tuple, found.collect()), key=repr) == brute_force(rows)


def test_an_empty_table_and_a_long_text(spark):
    docs = spark.createDataFrame([(1, "x" * 3_000_000, None, "s", 1, "", "")], SCHEMA)
    assert verified(docs.limit(0), "text").collect() == []
    row = proofs(docs, "lang").first()
    assert row.leaf == row.subroot == row.root == leaf(docs.first()) and row.path == [] and row.lang is None

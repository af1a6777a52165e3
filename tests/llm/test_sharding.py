"""Sharding against its laws and the exact bytes of every shard.  All texts are made up for the test."""

import random

import pytest

from tillroll.llm.sharding import bytes_below, sharded

SCHEMA = "doc_id long, text string, Shard string, slot int, left int"


def documents(spark, texts):
    return spark.createDataFrame([(k, t, "old", 7, k) for k, t in enumerate(texts)], SCHEMA)


def check(rows, texts, shards):
    """Every row once, exact sizes, and slots from 0 without gaps."""
    assert sorted(r.left for r in rows) == list(range(len(texts)))
    assert all(r.size == len((texts[r.left] or "").encode()) + 1 and r.text == texts[r.left] for r in rows)
    sizes = [0] * shards
    for shard in range(shards):
        own = [r for r in rows if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        sizes[shard] = sum(r.size for r in own)
    return sizes


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    own = ["é" * rng.randrange(200) for _ in range(1500)]
    return own + ["the same text in a third of all rows"] * 1500 + [None, ""] * 20


@pytest.mark.parametrize("part_bytes", [1 << 28, 3000])
def test_shards_have_near_equal_bytes_whatever_their_parts(spark, texts, part_bytes):
    placed = sharded(documents(spark, texts), 8, part_bytes=part_bytes)
    assert placed.columns == ["doc_id", "text", "left", "size", "shard", "slot"]
    sizes = check(placed.collect(), texts, 8)
    assert max(sizes) - min(sizes) <= 2 * 401 + 0.002 * sum(sizes) / 8


def test_small_groups_of_equal_texts_stay_together(spark, texts):
    copies = [f"text {k % 400}" for k in range(1200)]
    rows = sharded(documents(spark, copies), 4).collect()
    check(rows, copies, 4)
    split = {t for t in copies if len({r.shard for r in rows if r.text == t}) > 1}
    assert len(split) <= 3


def test_runs_agree_and_one_text_can_exceed_a_shard(spark):
    texts = ["x" * 100_000, "y", "z", None]
    first, again = ([tuple(r) for r in sharded(documents(spark, texts)).orderBy("doc_id").collect()] for _ in range(2))
    assert first == again
    check(sharded(documents(spark, texts)).collect(), texts, 8)


def test_empty_table_and_rows_without_an_id(spark):
    docs = documents(spark, ["a", "b"])
    assert sharded(docs.limit(0)).collect() == []
    missing = docs.selectExpr("CAST(NULL AS long) AS doc_id", "'same' AS text")
    assert sorted(r.slot for r in sharded(missing, 2).collect()) == [0, 1]


def test_bytes_below_are_exact(spark):
    keys = spark.createDataFrame([(-5, 1), (0, 10), (0, 100), (7, 1000)], "key long, size long")
    assert [x.tolist() for x in bytes_below(keys, [-5, 0, 1, 9])] == [[0, 1, 111, 1111, 1111], [0, 1, 3, 4, 4]]

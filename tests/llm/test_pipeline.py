"""All stages of the corpus pipeline on odd tables.  All texts are made up for the test."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, left string, keys int, size int, copies int, t int"


@pytest.mark.parametrize("count", [0, 60])
def test_stages_keep_columns_and_drop_copies(spark, tmp_path, count):
    rng = random.Random(1)
    own = [" ".join(rng.choice(["stone", "river", "cloud", "field", "light"]) + str(rng.randrange(90)) for _ in range(80)) for _ in range(count)]
    near = [text.rsplit(" ", 1)[0] + " other" for text in own[:20]]
    texts = (own + near + [None, "", " \n", "é" * 50]) if count else []
    rows = [(k, t, None, rng.choice(["a", None]), len(t or ""), "x", 1, 2, 3, 4) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA)
    spark.createDataFrame([(k, 1, 0) for k in range(count // 2)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")], name
        if name == "near dedup":
            assert {r.doc_id for r in docs.collect()} == set(range(count))
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()
    assert len(tokens) == docs.count() and all(len(r.ids) == r.n_tokens > 0 for r in tokens)

from __future__ import annotations

import csv
import glob
import gzip
import re

from rowcheck import assert_same_rows, duck_rows, spark_rows
from tillroll.operators import joins
from tillroll.plans import cleaning

CLEAN_TYPES = [
    "bigint", "int", "string", "timestamp_ntz", "bigint", "bigint", "bigint", "bigint",
    "decimal(10,2)", "decimal(10,2)", "decimal(10,2)", "bigint", "int",
]


def test_clean_transactions_matches_duckdb_sql(spark, sf001):
    df = cleaning.clean_transactions(spark, sf001)
    assert [f.dataType.simpleString() for f in df.schema.fields] == CLEAN_TYPES
    assert_same_rows(spark_rows(df), duck_rows(sf001, cleaning.CLEAN_TRANSACTIONS_SQL))


def test_clean_transactions_typed_matches_duckdb_sql(spark, sf001):
    df = cleaning.clean_transactions_typed(spark, sf001)
    assert_same_rows(spark_rows(df), duck_rows(sf001, cleaning.CLEAN_TRANSACTIONS_TYPED_SQL))


def test_normalize_timestamp_matches_duckdb_sql(spark, sf001):
    df = cleaning.normalize_timestamp(spark, sf001)
    assert df.columns == ["order_id", "line_id", "dt_text", "dt"]
    assert_same_rows(spark_rows(df), duck_rows(sf001, cleaning.NORMALIZE_TIMESTAMP_SQL))


def test_dedupe_matches_duckdb_sql(spark, sf001):
    df = cleaning.dedupe_transactions(spark, sf001)
    assert_same_rows(spark_rows(df), duck_rows(sf001, cleaning.DEDUPE_TRANSACTIONS_SQL))


def test_tasks_hold_no_more_lines_as_the_table_grows(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_HELD", 10)
    found = cleaning.dedupe(spark.range(400).selectExpr("id % 200 AS a", "string(id % 2) AS b", "nullif(id % 2, 1) AS c"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == plan.count(", 40), REPARTITION_BY_NUM") == 1
    assert found.where("n_copies = 2").count() == found.count() == 200


def test_preview_matches_duckdb_sql(spark, sf001):
    df = cleaning.preview_transactions(spark, sf001)
    assert_same_rows(spark_rows(df), duck_rows(sf001, cleaning.PREVIEW_TRANSACTIONS_SQL))


def test_late_posted_lines_match_duckdb_sql(spark, sf001):
    df = cleaning.late_posted_lines(spark, sf001)
    assert_same_rows(spark_rows(df), duck_rows(sf001, cleaning.LATE_POSTED_LINES_SQL))


def test_type_profile_matches_duckdb_sql(spark, sf001):
    df = cleaning.transaction_type_profile(spark, sf001)
    rows = {r[0]: r for r in spark_rows(df)}
    assert rows["Sale "][1] == "sale"
    assert rows[None][1:] == (None, None, rows[None][3])
    assert_same_rows(spark_rows(df), duck_rows(sf001, cleaning.TRANSACTION_TYPE_PROFILE_SQL))


def test_export_round_trip_loses_nothing(spark, sf001):
    df = cleaning.export_cleaned_csv(spark, sf001)
    assert [f.dataType.simpleString() for f in df.schema.fields] == CLEAN_TYPES
    assert_same_rows(spark_rows(df), duck_rows(sf001, cleaning.CLEAN_TRANSACTIONS_SQL))


def test_upsert_matches_duckdb_sql(spark, sf001):
    df = cleaning.upsert_staged_transactions(spark, sf001)
    assert_same_rows(spark_rows(df), duck_rows(sf001, cleaning.UPSERT_STAGED_TRANSACTIONS_SQL))

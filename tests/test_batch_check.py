from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from rowcheck import assert_same_rows, duck_rows, spark_rows

from tillroll.operators.cleaning import clean_transactions
from tillroll.plans.batch_check import CHECK_BATCH_SQL, KEY_AUDIT_OF_NEW_BATCH_SQL, StagedRecord, check_batch_before_load, key_audit_of_new_batch
from tillroll.plans.quality import duplicate_keys
from tillroll.session import read_table
from tillroll.specs import FACT_TRANSACTIONS


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_findings_match_duckdb_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    found = check_batch_before_load(spark, data)
    assert {r[0] for r in found.select("finding").distinct().collect()} == {"new", "resent", "changed"}
    assert_same_rows(spark_rows(found), duck_rows(data, CHECK_BATCH_SQL))


def test_a_loaded_batch_is_found_resent(spark, sf0001, scratch_dir):
    record = StagedRecord(spark, scratch_dir)
    batch = clean_transactions(read_table(spark, sf0001, "transactions_batch"))
    assert {r.finding for r in record.check(batch).collect()} == {"new"}
    assert record.add(batch, "b") and not record.add(batch, "b")
    again = record.check(batch)
    assert again.filter((F.col("finding") != "resent") | (F.col("batch_rows") != F.col("staged_rows")) | (F.col("dollars_change") != 0)).isEmpty()


def test_repeated_keys_match_duckdb_sql(spark, odd_dir):
    found = spark_rows(key_audit_of_new_batch(spark, odd_dir))
    assert found
    assert_same_rows(found, duck_rows(odd_dir, KEY_AUDIT_OF_NEW_BATCH_SQL))


def test_audits_of_each_batch_add_up_to_an_audit_of_all(spark, sf0001, scratch_dir):
    record, found = StagedRecord(spark, scratch_dir), {}
    batches = [clean_transactions(read_table(spark, sf0001, name)) for name in ("fact_transactions", "transactions_batch")]
    for n, batch in enumerate(batches):
        found |= {f"{r.order_id}|{r.line_id}": r.n for r in record.repeated_keys(batch).collect()}
        record.add(batch, str(n))
    assert found == {r.key_value: r.n for r in duplicate_keys(batches[0].union(batches[1]), FACT_TRANSACTIONS).collect()}


def test_lines_are_recorded_where_they_lie(spark, sf0001, scratch_dir):
    record = StagedRecord(spark, scratch_dir)
    record.add(clean_transactions(read_table(spark, sf0001, "fact_transactions").repartition(3)), "history")
    assert record.store.file_count("staged_lines") == 3


def test_an_audit_shuffles_only_orders_that_may_be_in_the_batch(spark, sf0001, scratch_dir, capsys):
    record, batch = StagedRecord(spark, scratch_dir), clean_transactions(read_table(spark, sf0001, "transactions_batch"))
    record.add(batch, "b")
    record.repeated_keys(batch.limit(5)).explain()
    assert "bitmap_construct_agg" in capsys.readouterr().out

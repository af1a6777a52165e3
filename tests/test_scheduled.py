from __future__ import annotations

import datetime as dt
import gzip
import os

import pytest
from rowcheck import assert_same_rows, spark_rows

from tillroll.operators.aggregates import weekly_sales
from tillroll.operators.cleaning import staged_lines
from tillroll.plans.scheduled import SalesWarehouse
from tillroll.specs import FACT_TRANSACTIONS

HEADER = "|".join(FACT_TRANSACTIONS.column_names)


def land(root: str, name: str, *lines: str) -> None:
    os.makedirs(root, exist_ok=True)
    with gzip.open(f"{root}/{name}.fact.transactions.dlm.gz", "wt", encoding="utf-8") as f:
        f.write("\n".join((HEADER,) + lines) + "\n")


def line(order: int, day: int, dollars: str, kind: str = "Sale") -> str:
    return f"{order}|1|{kind}|2024-01-01T09:00:00|10|20|{day}|1|1.00|{dollars}|0.00||"


@pytest.fixture()
def calendar(spark):
    # Day 20240103 lies in two weeks.
    days = [(20240101, 1), (20240102, 2), (20240103, 2), (20240103, 3)]
    return spark.createDataFrame(days, "fscldt_id long, fsclwk_id long")


@pytest.fixture()
def warehouse(spark, scratch_dir, calendar):
    out = SalesWarehouse(spark, f"{scratch_dir}/warehouse", "default.scheduled_test")
    history = [(1, 1, "Sale", None, 10, 20, day, 1, None, None, None, None, None) for day in (20240101, 20240102, 20240103)]
    out.load_history(spark.createDataFrame(history, FACT_TRANSACTIONS.schema()), calendar)
    return out


def files(root: str) -> set[str]:
    return {os.path.join(folder, name) for folder, _, names in os.walk(root) for name in names}


def test_each_file_counts_once_and_totals_equal_a_full_build(spark, scratch_dir, calendar, warehouse):
    landing = f"{scratch_dir}/landing"
    land(landing, "a", line(2, 20240102, "5.00"), line(2, 20240102, "5.00"), line(3, 20240102, "1.00", "x" * 51))
    assert len(warehouse.load_new_files(landing, calendar)) == 1
    land(landing, "b", line(4, 20240103, "7.00"), "|1|Sale||10|20|20240101|1|1.00|9.00|||")
    assert len(warehouse.load_new_files(landing, calendar)) == 1
    found = warehouse.weekly_sales()
    assert_same_rows(spark_rows(found.drop("last_file")), spark_rows(weekly_sales(staged_lines(warehouse.staged_lines()), calendar)))
    weeks = {r.fsclwk_id: (r.total_sales_dollars, r.last_file) for r in found.collect()}
    name = "{}.fact.transactions.dlm.gz".format
    assert weeks == {1: (None, None), 2: (17, name("b")), 3: (7, name("b"))}
    assert [(r.file_name, r.reason) for r in warehouse.rejects().collect()] == [(name("a"), "too_long")]


def test_a_run_without_new_files_writes_nothing(spark, scratch_dir, calendar, warehouse):
    landing = f"{scratch_dir}/landing"
    land(landing, "a", line(2, 20240102, "5.00"))
    warehouse.load_new_files(landing, calendar)
    before = files(warehouse.store.root)
    reopened = SalesWarehouse(spark, warehouse.store.root, warehouse.name)
    assert reopened.load_new_files(landing, calendar) == []
    assert files(warehouse.store.root) == before


def test_lines_of_a_file_are_kept_while_they_are_loaded(spark, scratch_dir, calendar, warehouse, monkeypatch):
    land(f"{scratch_dir}/landing", "a", line(2, 20240102, "5.00"))
    load, loaded = warehouse.load, []
    monkeypatch.setattr(warehouse, "load", lambda lines, *more: loaded.append((lines, lines.is_cached)) or load(lines, *more))
    warehouse.load_new_files(f"{scratch_dir}/landing", calendar)
    [(lines, kept)] = loaded
    assert kept and not lines.is_cached


def test_only_totals_that_a_load_added_to_are_summed_again(spark, scratch_dir, calendar, warehouse):
    land(f"{scratch_dir}/landing", "a", line(2, 20240101, "5.00"))
    warehouse.load_new_files(f"{scratch_dir}/landing", calendar)
    whole, summed = warehouse.store.rows_sql("weekly_sales").split(" UNION ALL ")
    assert "GROUP BY" not in whole and "GROUP BY" in summed
    assert {r.fsclwk_id for r in spark.sql(whole).collect()} == {2, 3} and {r.fsclwk_id for r in spark.sql(summed).collect()} == {1}
    assert_same_rows(spark_rows(warehouse.weekly_sales().drop("last_file")), spark_rows(weekly_sales(staged_lines(warehouse.staged_lines()), calendar)))


def test_upkeep_merges_files_and_changes_no_row(spark, calendar, warehouse):
    lines = lambda k: spark.createDataFrame([(k, 1, "Sale", None, 10, 20, 20240102, 1, None, None, None, None, None)], FACT_TRANSACTIONS.schema())
    for k in range(4):
        assert warehouse.load(lines(k), calendar, f"f{k}") and not warehouse.load(lines(k), calendar, f"f{k}")
    rows, staged, before = spark_rows(warehouse.weekly_sales()), spark_rows(warehouse.staged_lines()), warehouse.file_counts()
    reading = warehouse.staged_lines()  # planned before the upkeep, read after it
    on_disk = files(warehouse.store.root)
    warehouse.maintain(dt.datetime.now())
    assert_same_rows(spark_rows(reading), staged)
    assert_same_rows(spark_rows(warehouse.staged_lines()), staged)
    assert_same_rows(spark_rows(warehouse.weekly_sales()), rows)
    after = warehouse.file_counts()
    assert after["fact_transactions"] < before["fact_transactions"] and on_disk - files(warehouse.store.root)
    warehouse.maintain(dt.datetime.now())
    assert warehouse.file_counts() == after
    assert warehouse.load(lines(9), calendar, "f9") and len(spark_rows(warehouse.staged_lines())) == len(staged) + 1


def test_loads_and_upkeep_do_not_rewrite_a_large_history(spark, scratch_dir, calendar):
    warehouse = SalesWarehouse(spark, f"{scratch_dir}/large", "default.large_test")
    lines = spark.range(20_000).selectExpr(
        "id AS order_id", "1 AS line_id", "'Sale' AS type", "'2024-01-01T09:00:00' AS dt", "id % 7 AS pos_site_id", "id AS sku_id", "20240101L AS fscldt_id",
        "1L AS price_substate_id", "1.00BD AS sales_units", "2.00BD AS sales_dollars", "0.00BD AS discount_dollars", "NULL AS original_order_id", "NULL AS original_line_id",
    )
    warehouse.load_history(lines, calendar)
    [history] = warehouse.store.state()["tables"]["weekly_sales"]["1"]
    for k in range(3):
        warehouse.load(lines.where(f"order_id BETWEEN {k} AND {k + 1}"), calendar, f"f{k}")
    versions = warehouse.store.state()["tables"]["weekly_sales"]["1"]
    added = warehouse.store._rows("weekly_sales", [warehouse.store._folder("weekly_sales", v, "1") for v in versions if v != history])
    assert history in versions and added.count() == 4
    want = spark_rows(weekly_sales(staged_lines(warehouse.staged_lines()), calendar))
    assert_same_rows(spark_rows(warehouse.weekly_sales().drop("last_file")), want)
    assert_same_rows(spark_rows(warehouse.store.read("weekly_sales")), want)
    staged = spark_rows(warehouse.staged_lines())
    warehouse.maintain(dt.datetime.now())
    tables = warehouse.store.state()["tables"]
    assert all(len(v) == 2 for name in ("weekly_sales", "staged_lines") for v in tables[name].values()) and history in tables["weekly_sales"]["1"]
    assert_same_rows(spark_rows(warehouse.weekly_sales().drop("last_file")), want)
    assert_same_rows(spark_rows(warehouse.staged_lines()), staged)

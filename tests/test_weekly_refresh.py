from __future__ import annotations

import datetime as dt
import os
import threading
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from refreshing import refresh_aggregate
from rowcheck import assert_same_rows, duck_rows, spark_rows

from tillroll.operators.cleaning import staged_lines
from tillroll.plans import weekly
from tillroll.session import read_table

TOTALS = ["pos_site_id", "sku_id", "fsclwk_id", "price_substate_id", "type",
          "total_sales_units", "total_sales_dollars", "total_discount_dollars"]


def test_build_weekly_sales_publishes_once_per_run(spark, sf001, scratch_dir):
    table = weekly.WeeklySalesTable(spark, f"{scratch_dir}/agg", view="default.mview_test_build")
    lines = staged_lines(read_table(spark, sf001, "fact_transactions"))
    cal = read_table(spark, sf001, "hier_clnd")
    at = dt.datetime(2025, 2, 3, 4, 5, 6, 789012)
    first = weekly.build_weekly_sales_table(spark, table, lines, cal, at)
    assert first.columns == weekly.AGGREGATE_COLUMNS
    assert {r[0] for r in first.select("last_updated").distinct().collect()} == {at}
    again = weekly.build_weekly_sales_table(spark, table, lines, cal, at)
    expected = duck_rows(sf001, weekly.WEEKLY_SALES_SQL)
    assert_same_rows(spark_rows(again.select(*TOTALS)), expected)
    assert_same_rows(spark_rows(spark.table("default.mview_test_build").select(*TOTALS)), expected)


def test_refresh_replaces_touched_weeks_with_batch_sums(spark, sf001):
    df = weekly.refresh_weekly_sales(spark, sf001)
    assert_same_rows(spark_rows(df.select(*TOTALS)), duck_rows(sf001, weekly.REFRESH_WEEKLY_SALES_TOTALS_SQL))
    weeks = {r[0] for r in spark_rows(weekly.affected_weeks_of_batch(spark, sf001))}
    stamps = {}
    for r in df.select("fsclwk_id", "last_updated").distinct().collect():
        stamps.setdefault(r[0] in weeks, set()).add(r[1])
    assert len(stamps[True]) == 1 and len(stamps[False]) == 1
    assert min(stamps[True]) > max(stamps[False])


def test_incremental_refresh_equals_full_rebuild(spark, sf001):
    df = weekly.incremental_refresh(spark, sf001)
    assert_same_rows(spark_rows(df.select(*TOTALS)), duck_rows(sf001, weekly.WEEKLY_SALES_WITH_BATCH_SQL))
    weeks = {r[0] for r in spark_rows(weekly.affected_weeks_of_batch(spark, sf001))}
    touched = {r[0] for r in df.filter(df.fsclwk_id.isin(list(w for w in weeks if w is not None))).select("last_updated").distinct().collect()}
    untouched = {r[0] for r in df.filter(~df.fsclwk_id.isin(list(w for w in weeks if w is not None))).select("last_updated").distinct().collect()}
    assert len(touched) == 1 and len(untouched) <= 1
    assert not untouched or min(touched) > max(untouched)


def test_failed_publish_leaves_readers_on_old_version(spark, sf001, scratch_dir):
    table = weekly.WeeklySalesTable(spark, f"{scratch_dir}/agg", view="default.mview_test_fail")
    lines = staged_lines(read_table(spark, sf001, "fact_transactions"))
    cal = read_table(spark, sf001, "hier_clnd")
    good = weekly.build_weekly_sales_table(spark, table, lines, cal, dt.datetime(2025, 1, 1))
    before = good.count()
    broken = weekly.build_aggregate(lines, cal, dt.datetime(2025, 1, 2)).withColumn(
        "type", F.when(F.col("sku_id") > 0, F.raise_error(F.lit("disk full"))).otherwise(F.col("type"))
    )
    try:
        table.publish(broken)
    except Exception:
        pass
    else:
        raise AssertionError("publish of a failing DataFrame should raise")
    assert table.current().count() == before
    assert spark.table("default.mview_test_fail").count() == before


def written_files(root):
    return {os.path.join(folder, name) for folder, _, names in os.walk(root) for name in names if name.endswith(".parquet")}


def test_backfill_resumes_after_stop(spark, sf001, scratch_dir):
    # Two fiscal months of lines keep the week-by-week run short.
    cal = read_table(spark, sf001, "hier_clnd")
    table = weekly.WeeklySalesTable(spark, f"{scratch_dir}/backfill", view="default.mview_test_backfill")
    table.stage(read_table(spark, sf001, "fact_transactions").filter("fscldt_id BETWEEN 20240101 AND 20240229"), "history")
    partial = weekly.backfill_weeks(table, cal, stop_after=3)
    assert partial.select("fsclwk_id").distinct().count() == 3
    before = written_files(f"{scratch_dir}/backfill/weekly_sales")
    # A week whose rows were written but not recorded is redone.
    table.store.write("weekly_sales", weekly.stamp(partial, "2024-01-01 00:00:00"))
    again = weekly.WeeklySalesTable(spark, f"{scratch_dir}/backfill", view="default.mview_test_backfill")
    full = weekly.backfill_weeks(again, cal)
    assert full.columns == TOTALS and before <= written_files(f"{scratch_dir}/backfill/weekly_sales")
    expected = weekly.weekly_sales_sql("(SELECT * FROM fact_transactions WHERE fscldt_id BETWEEN 20240101 AND 20240229)")
    assert_same_rows(spark_rows(full), duck_rows(sf001, expected))
    files = written_files(scratch_dir)
    weekly.backfill_weeks(again, cal)
    assert written_files(scratch_dir) == files


@pytest.fixture()
def small(spark, scratch_dir):
    """A table over made-up lines: one in each of the weeks 1 to 3, a business week apart."""
    schema = read_table(spark, os.environ["TEST_DATA_DIR"] + "/sf0.001", "fact_transactions").schema
    line = lambda order, day: (order, 1, "Sale", "2024-01-01T09:00:00", 5, 6, day, 1, Decimal(1), Decimal(2), Decimal(0), None, None)
    frame = lambda *rows: spark.createDataFrame([line(*r) for r in rows], schema)
    calendar = spark.createDataFrame([(20240101, 1, "a"), (20240108, 2, "b"), (20240115, 3, "c")], "fscldt_id long, fsclwk_id long, fscldt_label string")
    table = weekly.WeeklySalesTable(spark, f"{scratch_dir}/small", view="default.mview_test_small")
    table.stage(frame((1, 20240101), (2, 20240108), (3, 20240115), (4, 20250230)), "history")
    weekly.build_weekly_sales_table(spark, table, table.staged(), calendar, dt.datetime(2025, 1, 1))
    return table, calendar, frame


def test_a_refresh_writes_and_reads_only_touched_weeks_and_counts_a_batch_once(small, scratch_dir):
    table, calendar, frame = small
    before = written_files(f"{scratch_dir}/small/weekly_sales")
    for day in (2, 3):  # the same batch again, as after a stop
        found = weekly.refresh_with_batch(table, frame((9, 20240108)), "batch", calendar, dt.datetime(2025, 1, day))
        assert {r.fsclwk_id: (r.total_sales_dollars, r.last_updated.day) for r in found.collect()} == {1: (2, 1), 2: (4, day), 3: (2, 1)}
    new = written_files(f"{scratch_dir}/small/weekly_sales") - before
    assert new and all("fsclwk_id=2/" in path for path in new)
    files = table.staged([20240108]).inputFiles()
    assert len(files) == 2 and len({path.split("business_week=")[1].split("/")[0] for path in files}) == 1
    assert table.spark.table(table.view).count() == 3


def test_a_calendar_correction_changes_only_weeks_with_other_days(small):
    table, calendar, _ = small
    assert table.correct_calendar(calendar.withColumn("fscldt_label", F.lit("new")).orderBy(F.desc("fscldt_id")), table.staged(), "2025-02-01 00:00:00") == []
    other = calendar.filter("fsclwk_id < 3").union(calendar.filter("fsclwk_id = 2"))
    assert table.correct_calendar(other, table.staged(), "2025-02-02 00:00:00") == [2, 3]
    assert table.correct_calendar(other, table.staged(), "2025-02-03 00:00:00") == []
    assert {r.fsclwk_id: (r.total_sales_dollars, r.last_updated.day) for r in table.current().collect()} == {1: (2, 1), 2: (4, 2)}


def test_a_day_in_two_weeks_refreshes_only_the_touched_week(spark, scratch_dir):
    """Lines and calendar are made up: day 1 lies in weeks 1 and 2, the batch touches day 3 of week 2."""
    calendar = spark.createDataFrame([(1, 1), (2, 1), (1, 2), (3, 2)], "fscldt_id long, fsclwk_id long")
    schema = read_table(spark, os.environ["TEST_DATA_DIR"] + "/sf0.001", "fact_transactions").schema
    line = lambda order, day: (order, 1, "Sale", "2024-01-01T09:00:00", 5, 6, day, 1, Decimal(1), Decimal(2), Decimal(0), None, None)
    old, new = [line(1, 1), line(2, 2)], [line(3, 3)]
    frame = lambda rows: staged_lines(spark.createDataFrame(rows, schema))
    at = dt.datetime(2025, 2, 3)
    current = weekly.build_aggregate(frame(old), calendar, at)
    fresh = refresh_aggregate(current, frame(old + new), calendar, at, frame(new))
    assert_same_rows(spark_rows(fresh.select(*TOTALS)), spark_rows(weekly.build_aggregate(frame(old + new), calendar, at).select(*TOTALS)))


def test_creating_the_table_again_leaves_its_rows(spark, scratch_dir):
    spark.sql("CREATE OR REPLACE VIEW default.mview_test_kept AS SELECT 1 AS pos_site_id")
    weekly.WeeklySalesTable(spark, f"{scratch_dir}/new", view="default.mview_test_kept").create_if_absent()
    assert spark.table("default.mview_test_kept").count() == 1

from __future__ import annotations

from rowcheck import assert_same_rows, duck_rows, spark_rows

from tillroll.plans import weekly


def test_weekly_sales_matches_duckdb_sql(spark, sf001):
    df = weekly.weekly_sales(spark, sf001)
    assert df.columns == [
        "pos_site_id", "sku_id", "fsclwk_id", "price_substate_id", "type",
        "total_sales_units", "total_sales_dollars", "total_discount_dollars",
    ]
    assert [f.dataType.simpleString() for f in df.schema.fields] == [
        "bigint", "bigint", "bigint", "bigint", "string", "decimal(18,2)", "decimal(18,2)", "decimal(18,2)",
    ]
    assert_same_rows(spark_rows(df), duck_rows(sf001, weekly.WEEKLY_SALES_SQL))


def test_weekly_sales_plan_broadcasts_calendar_and_pushes_filters(spark, sf001):
    plan = weekly.weekly_sales(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert "IsNotNull(order_id)" in plan


def test_control_totals_match_duckdb_sql(spark, sf001):
    df = weekly.weekly_sales_control_totals(spark, sf001)
    assert df.columns == ["staged_rows", "aggregate_rows", "weeks", "units", "dollars", "discount"]
    assert_same_rows(spark_rows(df), duck_rows(sf001, weekly.CONTROL_TOTALS_SQL))


def test_affected_weeks_match_duckdb_sql(spark, sf001):
    df = weekly.affected_weeks_of_batch(spark, sf001)
    assert_same_rows(spark_rows(df), duck_rows(sf001, weekly.AFFECTED_WEEKS_SQL))

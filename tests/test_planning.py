from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from rowcheck import assert_same_rows, duck_rows, spark_rows

from tillroll.plans import mart, planning

CASES = [
    (planning, "sales_by_holiday"),
    (planning, "site_channel_mix_shift"),
    (planning, "last_known_costs"),
    (planning, "skus_bought_together"),
    (mart, "sales_line_mart"),
]


@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_report_matches_duckdb_sql(spark, odd_dir, module, name):
    df = getattr(module, name)(spark, odd_dir)
    assert_same_rows(spark_rows(df), duck_rows(odd_dir, getattr(module, f"{name.upper()}_SQL")))


def test_a_forecast_follows_share_and_level(spark):
    # Two SKUs share 12 units a week; all sales double in week 8, the last before the check weeks.
    rows = [(sku, week, units * (2 if week == 8 else 1)) for week in range(1, 13) for sku, units in ((1, 8), (2, 4))]
    rows.append((3, 10, 5))  # first sold in a check week: no history, no forecast
    units = spark.createDataFrame(rows, "sku_id long, week_index int, units int")
    weeks = spark.range(1, 15).select((F.col("id") + 202300).alias("fsclwk_id"), F.col("id").cast("int").alias("week_index"))
    out = {(r.sku_id, r.fsclwk_id - 202300): r for r in planning.unit_forecast(units, weeks).collect()}
    # The calendar lists only two of the four future weeks.
    assert set(out) == {(sku, week) for sku in (1, 2) for week in range(9, 15)}
    assert out[1, 9].forecast_units == pytest.approx(16) and out[2, 12].forecast_units == pytest.approx(8)
    assert out[1, 9].actual_units == 8 and out[1, 13].actual_units is None


def test_sales_in_the_check_weeks_leave_their_forecast_unchanged(spark):
    weeks = spark.range(1, 17).select(F.col("id").alias("fsclwk_id"), F.col("id").cast("int").alias("week_index"))

    def forecast(check_units: int) -> dict:
        rows = [(sku, week, sku if week < 9 else check_units) for week in range(1, 13) for sku in (1, 2)]
        units = spark.createDataFrame(rows, "sku_id long, week_index int, units int")
        return {(r.sku_id, r.fsclwk_id): r.forecast_units for r in planning.unit_forecast(units, weeks).collect() if r.fsclwk_id < 13}

    assert forecast(1) == forecast(50)

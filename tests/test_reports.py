from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from rowcheck import assert_same_rows, duck_rows, spark_rows

from tillroll.operators.cleaning import staged_lines
from tillroll.operators.aggregates import qualifying_lines
from tillroll.operators.joins import sum_through_dimension
from tillroll.plans import reports
from tillroll.session import read_table

CASES = [
    ("weekly_sales_by_department", "WEEKLY_SALES_BY_DEPARTMENT_SQL"),
    ("weekly_sales_by_channel", "WEEKLY_SALES_BY_CHANNEL_SQL"),
    ("weekly_sales_by_region", "WEEKLY_SALES_BY_REGION_SQL"),
    ("sales_by_season", "SALES_BY_SEASON_SQL"),
    ("sales_by_price_state", "SALES_BY_PRICE_STATE_SQL"),
    ("sales_by_fiscal_month", "SALES_BY_FISCAL_MONTH_SQL"),
    ("daily_sales_by_site", "DAILY_SALES_BY_SITE_SQL"),
    ("fiscal_period_rollup", "FISCAL_PERIOD_ROLLUP_SQL"),
    ("fiscal_year_to_date_sales", "FISCAL_YEAR_TO_DATE_SALES_SQL"),
    ("week_over_week_sales", "WEEK_OVER_WEEK_SALES_SQL"),
    ("moving_four_week_sales", "MOVING_FOUR_WEEK_SALES_SQL"),
    ("prior_year_weekly_sales", "PRIOR_YEAR_WEEKLY_SALES_SQL"),
    ("top_skus_per_week", "TOP_SKUS_PER_WEEK_SQL"),
    ("rank_skus_in_department", "RANK_SKUS_IN_DEPARTMENT_SQL"),
    ("order_totals", "ORDER_TOTALS_SQL"),
    ("basket_size_by_site_week", "BASKET_SIZE_BY_SITE_WEEK_SQL"),
    ("distinct_orders_per_week", "DISTINCT_ORDERS_PER_WEEK_SQL"),
    ("weekly_margin", "WEEKLY_MARGIN_SQL"),
    ("weekly_standard_cost_margin", "WEEKLY_STANDARD_COST_MARGIN_SQL"),
    ("missing_cost_days", "MISSING_COST_DAYS_SQL"),
    ("discount_rate_by_channel_week", "DISCOUNT_RATE_BY_CHANNEL_WEEK_SQL"),
    ("return_lines_to_original", "RETURN_LINES_TO_ORIGINAL_SQL"),
    ("orphan_returns", "ORPHAN_RETURNS_SQL"),
    ("return_rate_by_sku", "RETURN_RATE_BY_SKU_SQL"),
    ("orphan_fact_dates", "ORPHAN_FACT_DATES_SQL"),
    ("unmatched_dimension_ids", "UNMATCHED_DIMENSION_IDS_SQL"),
    ("hierarchy_conflicts", "HIERARCHY_CONFLICTS_SQL"),
    ("calendar_gaps", "CALENDAR_GAPS_SQL"),
    ("refresh_change_report", "REFRESH_CHANGE_REPORT_SQL"),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_duckdb_sql(spark, sf001, name, sql):
    df = getattr(reports, name)(spark, sf001)
    assert_same_rows(spark_rows(df), duck_rows(sf001, getattr(reports, sql)))


def test_lines_are_summed_before_they_meet_a_dimension(spark, sf001):
    lines = qualifying_lines(staged_lines(read_table(spark, sf001, "fact_transactions")), read_table(spark, sf001, "hier_clnd"))
    prod = read_table(spark, sf001, "hier_prod")
    group = ("fsclwk_id", "dept_id")
    found = sum_through_dimension(lines, prod, "sku_id", "sku_id", ("dept_id",), group, reports.MEASURE_SUMS, count_as="n")
    joined = lines.join(prod.where("sku_id IS NOT NULL").select("sku_id", "dept_id"), "sku_id", "left")
    sums = [F.sum(source).alias(name) for name, source in reports.MEASURE_SUMS.items()]
    assert_same_rows(spark_rows(found), spark_rows(joined.groupBy(*group).agg(*sums, F.count("*").alias("n"))))


def test_approx_distinct_orders_within_five_percent(spark, sf001):
    approx = {r[0]: r[1] for r in spark_rows(reports.approx_distinct_orders_per_week(spark, sf001))}
    exact = {r[0]: r[1] for r in spark_rows(reports.distinct_orders_per_week(spark, sf001))}
    assert approx.keys() == exact.keys()
    for week, n in exact.items():
        assert abs(approx[week] - n) <= 0.05 * n


def test_approx_quantiles_within_rank_tolerance(spark, sf001):
    values = duck_rows(sf001, f"""
        SELECT c.fsclwk_id, SUM(l.sales_dollars) FROM ({reports.LINES_SQL}) l JOIN hier_clnd c ON l.fscldt_id = c.fscldt_id
        WHERE c.fsclwk_id IS NOT NULL AND l.sales_dollars IS NOT NULL GROUP BY c.fsclwk_id, l.order_id""")
    by_week: dict = {}
    for w, v in values:
        by_week.setdefault(w, []).append(float(v))

    def exact(sorted_vals, q):
        n = len(sorted_vals)
        for i, v in enumerate(sorted_vals):
            if i + 1 >= q * n:
                return v
        return sorted_vals[-1]

    for w, p50, p90 in spark_rows(reports.approx_order_value_quantiles(spark, sf001)):
        vals = sorted(by_week[w])
        for q, got in ((0.5, p50), (0.9, p90)):
            lo, hi = exact(vals, max(q - 0.01, 0)), exact(vals, min(q + 0.01, 1))
            assert lo <= got <= hi, (w, q, got, lo, hi)

"""Queries on the odd tables (NULLs, repeated rows and repeated keys) against DuckDB SQL."""

from __future__ import annotations

import pytest
from rowcheck import assert_same_rows, duck_rows, spark_rows

from tillroll.plans import cleaning, quality, reports, weekly

CASES = [
    (weekly.weekly_sales, weekly.WEEKLY_SALES_SQL),
    (weekly.weekly_sales_control_totals, weekly.CONTROL_TOTALS_SQL),
    (weekly.affected_weeks_of_batch, weekly.AFFECTED_WEEKS_SQL),
    (cleaning.clean_transactions, cleaning.CLEAN_TRANSACTIONS_SQL),
    (cleaning.clean_transactions_typed, cleaning.CLEAN_TRANSACTIONS_TYPED_SQL),
    (cleaning.dedupe_transactions, cleaning.DEDUPE_TRANSACTIONS_SQL),
    (cleaning.preview_transactions, cleaning.PREVIEW_TRANSACTIONS_SQL),
    (cleaning.late_posted_lines, cleaning.LATE_POSTED_LINES_SQL),
    (cleaning.transaction_type_profile, cleaning.TRANSACTION_TYPE_PROFILE_SQL),
    (cleaning.upsert_staged_transactions, cleaning.UPSERT_STAGED_TRANSACTIONS_SQL),
    (quality.primary_key_audit, quality.PRIMARY_KEY_AUDIT_SQL),
    (quality.constraint_violations, quality.CONSTRAINT_VIOLATIONS_SQL),
    (reports.weekly_sales_by_department, reports.WEEKLY_SALES_BY_DEPARTMENT_SQL),
    (reports.weekly_sales_by_channel, reports.WEEKLY_SALES_BY_CHANNEL_SQL),
    (reports.weekly_sales_by_region, reports.WEEKLY_SALES_BY_REGION_SQL),
    (reports.sales_by_price_state, reports.SALES_BY_PRICE_STATE_SQL),
    (reports.fiscal_period_rollup, reports.FISCAL_PERIOD_ROLLUP_SQL),
    (reports.fiscal_year_to_date_sales, reports.FISCAL_YEAR_TO_DATE_SALES_SQL),
    (reports.week_over_week_sales, reports.WEEK_OVER_WEEK_SALES_SQL),
    (reports.moving_four_week_sales, reports.MOVING_FOUR_WEEK_SALES_SQL),
    (reports.prior_year_weekly_sales, reports.PRIOR_YEAR_WEEKLY_SALES_SQL),
    (reports.top_skus_per_week, reports.TOP_SKUS_PER_WEEK_SQL),
    (reports.rank_skus_in_department, reports.RANK_SKUS_IN_DEPARTMENT_SQL),
    (reports.basket_size_by_site_week, reports.BASKET_SIZE_BY_SITE_WEEK_SQL),
    (reports.weekly_margin, reports.WEEKLY_MARGIN_SQL),
    (reports.weekly_standard_cost_margin, reports.WEEKLY_STANDARD_COST_MARGIN_SQL),
    (reports.missing_cost_days, reports.MISSING_COST_DAYS_SQL),
    (reports.return_lines_to_original, reports.RETURN_LINES_TO_ORIGINAL_SQL),
    (reports.orphan_returns, reports.ORPHAN_RETURNS_SQL),
    (reports.return_rate_by_sku, reports.RETURN_RATE_BY_SKU_SQL),
    (reports.orphan_fact_dates, reports.ORPHAN_FACT_DATES_SQL),
    (reports.unmatched_dimension_ids, reports.UNMATCHED_DIMENSION_IDS_SQL),
    (reports.hierarchy_conflicts, reports.HIERARCHY_CONFLICTS_SQL),
    (reports.calendar_gaps, reports.CALENDAR_GAPS_SQL),
    (reports.refresh_change_report, reports.REFRESH_CHANGE_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables_match_duckdb_sql(spark, odd_dir, job, sql):
    assert_same_rows(spark_rows(job(spark, odd_dir)), duck_rows(odd_dir, sql))

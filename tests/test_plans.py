"""Plan checks: no query runs Python per row, and scans read only what they need."""

from __future__ import annotations

import pytest

from tillroll.plans import cleaning, quality, reports, weekly

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")

JOBS = [
    weekly.weekly_sales,
    weekly.weekly_sales_control_totals,
    cleaning.clean_transactions,
    cleaning.dedupe_transactions,
    quality.primary_key_audit,
    quality.constraint_violations,
    reports.weekly_margin,
    reports.weekly_sales_by_department,
    reports.fiscal_period_rollup,
    reports.prior_year_weekly_sales,
    reports.top_skus_per_week,
    reports.approx_order_value_quantiles,
    reports.unmatched_dimension_ids,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_the_plan(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert not [n for n in PYTHON_NODES if n in plan]


def test_flagship_scan_is_pruned(spark, sf0001):
    plan = _plan(weekly.weekly_sales(spark, sf0001))
    assert "dt:string" not in plan and "original_order_id" not in plan
    assert "PushedFilters: [IsNotNull(order_id), IsNotNull(line_id)" in plan

"""What readers see after a refresh, as one frame."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillroll.operators.aggregates import affected_weeks
from tillroll.plans.weekly import weeks_anew


def refresh_aggregate(current: DataFrame, staged: DataFrame, calendar: DataFrame, at, changed: DataFrame | None = None) -> DataFrame:
    """``current`` without the weeks that ``changed`` (default: ``staged``) touches, and those computed anew."""
    weeks = affected_weeks(staged if changed is None else changed, calendar)
    kept = current.join(weeks, "fsclwk_id", "left_anti").select(*current.columns)
    return kept.unionByName(weeks_anew(staged, calendar, weeks, at))

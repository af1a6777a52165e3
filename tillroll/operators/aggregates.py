"""Grouped exact sums and the weekly sales aggregate.

Plan shape of :func:`weekly_sales`: Parquet scan (pruned to 8 columns, NULL
filters pushed) -> broadcast hash join to the calendar ->
partial hash aggregate -> one shuffle on the five grain columns -> final
aggregate.  The partial aggregate runs map-side, so a hot key (a carrier bag
on a tenth of all lines, a busy digital site) reaches the shuffle as at most
one row per task, never as a third of the data.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cleaning import all_not_null
from tillroll.operators.joins import with_calendar
from tillroll.session import utc_literal
from tillroll.specs import SALES_MEASURES, WEEKLY_SALES_GRAIN

TOTAL_TYPE = "decimal(18,2)"
# Grouping columns of the aggregate that must be present (type is filled, never NULL).
REQUIRED_GRAIN = ("pos_site_id", "sku_id", "fsclwk_id", "price_substate_id")
ID_COLUMNS = ("pos_site_id", "sku_id", "fsclwk_id", "price_substate_id")


# Money and units are decimal(10,2): scale 2.
MEASURE_SCALE = 2


def exact_sum(column: str, alias: str | None = None, type_name: str = TOTAL_TYPE, scale: int | None = None) -> Column:
    """Exact decimal sum over non-NULL values (NULL when all are NULL), stored as ``type_name``.

    With ``scale`` (the input's decimal scale, at most 18 digits in all), the
    sum runs over unscaled 64-bit integers instead of wide decimals, which
    keeps the aggregation buffer a primitive long; the result is identical.
    """
    if scale is None:
        total = F.sum(column)
    else:
        unscaled = F.sum((F.col(column) * (10**scale)).cast("bigint"))
        total = unscaled.cast("decimal(38,0)") * F.lit(Decimal(1).scaleb(-scale))
    return total.cast(type_name).alias(alias or f"total_{column}")


def sum_by(df: DataFrame, keys: list[str] | tuple[str, ...], measures=SALES_MEASURES, prefix: str = "total_") -> DataFrame:
    """``GROUP BY keys`` with one exact sum per (decimal(10,2)) measure, named ``prefix + measure``."""
    return df.groupBy(*keys).agg(*[exact_sum(m, f"{prefix}{m}", scale=MEASURE_SCALE) for m in measures])


def require(df: DataFrame, columns: tuple[str, ...] = REQUIRED_GRAIN) -> DataFrame:
    """Keep rows whose listed columns are all non-NULL."""
    return df.filter(all_not_null(columns))


def qualifying_lines(lines: DataFrame, calendar: DataFrame, calendar_columns: tuple[str, ...] = ("fsclwk_id",)) -> DataFrame:
    """Staged lines joined to the calendar with the grain's NULL filters applied."""
    cols = tuple(dict.fromkeys(("fsclwk_id",) + tuple(calendar_columns)))
    return require(with_calendar(lines, calendar, cols))


def cast_ids(df: DataFrame, columns=ID_COLUMNS, type_name: str = "bigint") -> DataFrame:
    """Cast id columns (when present) to ``type_name``."""
    present = {c: F.col(c).cast(type_name) for c in columns if c in df.columns}
    return df.withColumns(present) if present else df


def weekly_sums(dated_lines: DataFrame) -> DataFrame:
    """Weekly sums of lines that already carry their ``fsclwk_id``."""
    grouped = sum_by(require(dated_lines), WEEKLY_SALES_GRAIN)
    return cast_ids(grouped).select(*WEEKLY_SALES_GRAIN, *[f"total_{m}" for m in SALES_MEASURES])


def weekly_sales(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Weekly units, dollars and discount per site, SKU, week, price substate and type.

    ``lines`` are staged lines (see :func:`tillroll.operators.cleaning.staged_lines`).
    """
    lines = lines.filter(all_not_null(("pos_site_id", "sku_id", "price_substate_id", "fscldt_id")))
    return weekly_sums(with_calendar(lines, calendar))


def affected_weeks(lines: DataFrame, calendar: DataFrame, keep_null: bool = False) -> DataFrame:
    """Distinct fiscal weeks the lines touch, taken before any NULL filter.

    Distinct business days are taken first so the calendar join sees one row
    per day, not one per line.  ``keep_null`` keeps a NULL week (calendar rows
    without a week) as one row.
    """
    days = lines.select("fscldt_id").filter(F.col("fscldt_id").isNotNull()).distinct()
    weeks = with_calendar(days, calendar).select(F.col("fsclwk_id").cast("bigint").alias("fsclwk_id")).distinct()
    return weeks if keep_null else weeks.filter(F.col("fsclwk_id").isNotNull())


def stamp(df: DataFrame, at) -> DataFrame:
    """Stamp every row with ``last_updated = at`` (a UTC ``timestamp_ntz``)."""
    return df.withColumn("last_updated", utc_literal(at))

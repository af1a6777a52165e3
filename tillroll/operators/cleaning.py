"""Cleaning an extract: posting times, NULL keys and the missing-value fill.

Each step is a narrow ``DataFrame -> DataFrame`` transform (no shuffle), and
the fill is one ``select`` so Catalyst keeps a single projection.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.timestamps import parse_posting_time
from tillroll.specs import FACT_TRANSACTIONS, TableSpec

UNKNOWN = "UNKNOWN"
FILL_POLICIES = ("strings", "typed")


def all_not_null(columns: list[str] | tuple[str, ...]) -> Column:
    """``c1 IS NOT NULL AND c2 IS NOT NULL ...``; pushes down to Parquet scans."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


def normalize_timestamps(df: DataFrame, columns: tuple[str, ...] = ("dt",)) -> DataFrame:
    """Replace posting-time text columns by UTC timestamps; absent columns pass through."""
    present = {c: parse_posting_time(F.col(c)) for c in columns if c in df.columns}
    return df.withColumns(present) if present else df


def drop_null_keys(df: DataFrame, keys: tuple[str, ...] | list[str]) -> DataFrame:
    """Drop a row when any key column is NULL.  Repeated rows and keys stay."""
    return df.filter(all_not_null(keys)) if keys else df


def _fill_value(data_type: T.DataType, policy: str):
    if isinstance(data_type, T.StringType):
        return F.lit(UNKNOWN)
    if policy != "typed":
        return None
    if isinstance(data_type, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return F.lit(0).cast(data_type)
    if isinstance(data_type, T.DecimalType):
        return F.lit(0).cast(data_type)
    if isinstance(data_type, T.BooleanType):
        return F.lit(False)
    return None


def fill_missing(df: DataFrame, spec: TableSpec, policy: str = "strings") -> DataFrame:
    """Fill NULLs in the spec's fillable (nullable, non-key) columns.

    ``policy="strings"``: only text columns get ``'UNKNOWN'``.
    ``policy="typed"``: integers 0, decimals 0, booleans false, text ``'UNKNOWN'``.
    Dates and timestamps are never filled.
    """
    if policy not in FILL_POLICIES:
        raise ValueError(f"policy must be one of {FILL_POLICIES}")
    fillable = {c.name for c in spec.columns if c.nullable}
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for name in df.columns:
        value = _fill_value(types[name], policy) if name in fillable else None
        out.append(F.coalesce(F.col(name), value).alias(name) if value is not None else F.col(name))
    return df.select(*out)


def clean_table(df: DataFrame, spec: TableSpec, policy: str = "strings") -> DataFrame:
    """The cleaning job for one table: timestamps, then NULL keys, then the fill."""
    df = normalize_timestamps(df) if spec.name == FACT_TRANSACTIONS.name else df
    return fill_missing(drop_null_keys(df, spec.keys), spec, policy)


def clean_transactions(df: DataFrame, policy: str = "strings") -> DataFrame:
    """Clean order lines: parse ``dt``, drop NULL keys, fill per ``policy``."""
    return clean_table(df, FACT_TRANSACTIONS, policy)


def staged_lines(df: DataFrame) -> DataFrame:
    """Order lines as the aggregates see them: keys present, missing type as ``'UNKNOWN'``.

    The same rows as :func:`clean_transactions` without parsing ``dt``, so
    queries that never read the posting time do not pay for it.
    """
    return drop_null_keys(df, FACT_TRANSACTIONS.keys).withColumn(
        "type", F.coalesce(F.col("type"), F.lit(UNKNOWN))
    )

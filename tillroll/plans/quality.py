"""Staging loads and data-quality reports over the ten cleaned retail tables.

Each check is one aggregation per table (map-side partial aggregation, one
small shuffle), unpivoted into report rows; nothing is collected.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.cleaning import clean_table, drop_null_keys, normalize_timestamps, staged_lines
from tillroll.plans.cleaning import clean_all, read_staging_tables
from tillroll.plans.warehouse import load_cleaned_tables, staged_type
from tillroll.plans.weekly import build_aggregate, utc_now
from tillroll.session import ensure_utc, new_work_dir
from tillroll.specs import ALL_SPECS, FACT_TRANSACTIONS, MVIEW_WEEKLY_SALES, STAGING_TABLES, TableSpec


# Order-line columns that must be present for a line to reach the weekly aggregate.
GRAIN_IDS = ("pos_site_id", "sku_id", "fscldt_id", "price_substate_id")


def _keys_present_sql(spec: TableSpec) -> str:
    return " AND ".join(f"{k} IS NOT NULL" for k in spec.keys)


def _primary_key_audit_sql() -> str:
    parts = []
    for s in STAGING_TABLES:
        keys = ", ".join(s.keys)
        text = "concat_ws('|', " + ", ".join(f"CAST({k} AS VARCHAR)" for k in s.keys) + ")"
        parts.append(
            f"SELECT '{s.name}' AS table_name, {text} AS key_value, count(*) AS n FROM {s.name} "
            f"WHERE {_keys_present_sql(s)} GROUP BY {keys} HAVING count(*) > 1"
        )
    return "\nUNION ALL\n".join(parts)


def _constraint_violations_sql() -> str:
    parts = []
    for s in STAGING_TABLES:
        for c, n in s.length_limits.items():
            parts.append(
                f"SELECT '{s.name}' AS table_name, '{c}' AS column_name, 'too_long' AS rule, count(*) AS n "
                f"FROM {s.name} WHERE {_keys_present_sql(s)} AND length({c}) > {n} HAVING count(*) > 0"
            )
    for c in GRAIN_IDS:
        parts.append(
            f"SELECT 'fact_transactions' AS table_name, '{c}' AS column_name, 'null' AS rule, count(*) AS n "
            f"FROM fact_transactions WHERE {_keys_present_sql(FACT_TRANSACTIONS)} AND {c} IS NULL HAVING count(*) > 0"
        )
    return "\nUNION ALL\n".join(parts)


def _load_staging_sql() -> str:
    parts = []
    for s in STAGING_TABLES:
        too_long = " OR ".join(f"coalesce(length({c}) > {n}, false)" for c, n in s.length_limits.items()) or "false"
        parts.append(
            f"SELECT '{s.name}' AS table_name, count(*) FILTER (WHERE NOT ({too_long})) AS rows_loaded, "
            f"count(*) FILTER (WHERE {too_long}) AS rows_rejected FROM {s.name} WHERE {_keys_present_sql(s)}"
        )
    return "\nUNION ALL\n".join(parts)


# DuckDB SQL for repeated declared keys in the cleaned tables.
PRIMARY_KEY_AUDIT_SQL = _primary_key_audit_sql()

# DuckDB SQL for text-limit and empty-grain violations in the cleaned tables.
CONSTRAINT_VIOLATIONS_SQL = _constraint_violations_sql()

# DuckDB SQL for rows loaded and rejected per staging table.
LOAD_STAGING_SQL = _load_staging_sql()

# DuckDB SQL for staging row counts after the load.
STAGING_ROW_COUNTS_SQL = f"SELECT table_name, rows_loaded AS n FROM ({LOAD_STAGING_SQL}) loads"


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def duplicate_keys(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Key values found in more than one row: (table_name, key_value, n).

    ``key_value`` joins the key columns as text with ``|`` (integers in plain
    decimal, text unchanged).  Exact repeats count.
    """
    key_text = F.concat_ws("|", *[F.col(k).cast("string") for k in spec.keys])
    counts = df.groupBy(*spec.keys).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    return counts.select(F.lit(spec.name).alias("table_name"), key_text.alias("key_value"), "n")


def primary_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every declared key value occurring more than once in a cleaned table."""
    ensure_utc(spark)
    tables = read_staging_tables(spark, data_dir)
    return _union([duplicate_keys(drop_null_keys(tables[s.name], s.keys), s) for s in STAGING_TABLES])


def violation_counts(df: DataFrame, spec: TableSpec) -> DataFrame:
    """(table_name, column_name, rule, n) for over-long text and, on order lines, empty grain ids."""
    checks = [
        (c, "too_long", F.count(F.when(F.length(F.col(c)) > n, 1)))
        for c, n in spec.length_limits.items()
    ]
    if spec.name == FACT_TRANSACTIONS.name:
        checks += [(c, "null", F.count(F.when(F.col(c).isNull(), 1))) for c in GRAIN_IDS]
    if not checks:
        return None
    wide = df.agg(*[expr.alias(f"{rule}:{col}") for col, rule, expr in checks])
    long = wide.unpivot([], [f"{rule}:{col}" for col, rule, _ in checks], "check", "n")
    return long.filter(F.col("n") > 0).select(
        F.lit(spec.name).alias("table_name"),
        F.split("check", ":").getItem(1).alias("column_name"),
        F.split("check", ":").getItem(0).alias("rule"),
        F.col("n").cast("bigint").alias("n"),
    )


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows breaking a declared text limit or leaving an aggregate grain id empty."""
    ensure_utc(spark)
    tables = read_staging_tables(spark, data_dir)
    frames = [violation_counts(clean_table(tables[s.name], s), s) for s in STAGING_TABLES]
    return _union([f for f in frames if f is not None])


def load_staging_tables(spark: SparkSession, data_dir: str, db: str = "staging", at: _dt.datetime | None = None) -> DataFrame:
    """Clean the ten tables to gzip CSV, then load them into ``db`` (rejects quarantined)."""
    ensure_utc(spark)
    root = new_work_dir(spark, "warehouse")
    clean_all(spark, read_staging_tables(spark, data_dir), f"{root}/transformed")
    return load_cleaned_tables(spark, f"{root}/transformed", db, root, at or utc_now())


def load_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create staging, load the ten cleaned tables, report loaded and rejected rows per table."""
    return load_staging_tables(spark, data_dir)


def staging_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the ten staging tables, as counted by the load that wrote them."""
    return load_staging_tables(spark, data_dir).select("table_name", F.col("rows_loaded").alias("n"))


def spec_rows(spark: SparkSession, specs: tuple[TableSpec, ...] = ALL_SPECS) -> DataFrame:
    """One row per declared column: position, staged type, nullability, fill flag, key membership, length limit."""
    rows = [
        (s.name, i + 1, c.name, staged_type(s, c), c.name not in s.keys, c.nullable, c.name in s.keys, c.max_length)
        for s in specs
        for i, c in enumerate(s.columns)
    ]
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("position", T.IntegerType()),
            T.StructField("column_name", T.StringType()),
            T.StructField("declared_type", T.StringType()),
            T.StructField("nullable", T.BooleanType()),
            T.StructField("fill_when_null", T.BooleanType()),
            T.StructField("is_key", T.BooleanType()),
            T.StructField("max_length", T.IntegerType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Observed type, NULL rows and longest text per column of ``df``."""
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    aggs = []
    for c in df.columns:
        aggs.append(F.count(F.when(F.col(c).isNull(), 1)).alias(f"nulls:{c}"))
        length = F.max(F.length(F.col(c))) if types[c] == "string" else F.lit(None).cast("int")
        aggs.append(length.cast("bigint").alias(f"len:{c}"))
    wide = df.agg(*aggs)
    nulls = wide.unpivot([], [f"nulls:{c}" for c in df.columns], "k", "null_rows")
    lengths = wide.unpivot([], [f"len:{c}" for c in df.columns], "k", "max_observed_length")
    nulls = nulls.select(F.substring_index("k", ":", -1).alias("column_name"), "null_rows")
    lengths = lengths.select(F.substring_index("k", ":", -1).alias("column_name"), "max_observed_length")
    observed = F.create_map(*[x for c in df.columns for x in (F.lit(c), F.lit(types[c]))])
    return nulls.join(lengths, "column_name").select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        observed[F.col("column_name")].alias("observed_type"),
        F.col("null_rows").cast("bigint").alias("null_rows"),
        "max_observed_length",
    )


def describe_table_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every declared column of the staging tables and the aggregate beside what the data holds."""
    ensure_utc(spark)
    tables = read_staging_tables(spark, data_dir)
    tables[MVIEW_WEEKLY_SALES.name] = build_aggregate(
        staged_lines(tables[FACT_TRANSACTIONS.name]), tables["hier_clnd"], utc_now()
    )
    tables[FACT_TRANSACTIONS.name] = normalize_timestamps(tables[FACT_TRANSACTIONS.name])
    profiles = _union([column_profile(tables[s.name], s.name) for s in ALL_SPECS])
    specs = spec_rows(spark)
    return specs.join(profiles, ["table_name", "column_name"], "left").select(
        "table_name", "position", "column_name", "declared_type", "nullable", "fill_when_null", "is_key", "max_length",
        "observed_type", "null_rows", "max_observed_length",
    )


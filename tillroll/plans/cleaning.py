"""Cleaning jobs over the order-line extract and the ten retail tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import business_week, day_key_to_date
from tillroll.functions.timestamps import parse_posting_time
from tillroll.operators.cleaning import all_not_null, clean_table, clean_transactions as clean_lines, drop_null_keys
from tillroll.operators.joins import met_by, possibly_named, with_hint
from tillroll.plans.jobs import side_by_side
from tillroll.plans.store import Store, Table
from tillroll.plans.warehouse import too_long
from tillroll.session import ensure_utc, new_work_dir, read_table
from tillroll.sources.extracts import extract_path, read_cleaned, read_extract, write_cleaned
from tillroll.specs import FACT_TRANSACTIONS, STAGING_TABLES, TableSpec

TRANSACTION_COLUMNS = FACT_TRANSACTIONS.column_names

# Posting-time pattern for the DuckDB SQL (RE2 syntax, same as the Spark pattern).
POSTING_TIME_PATTERN_SQL = r"'^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(Z|[+-](?:0\d|1[0-8]):[0-5]\d)?\z'"

# DuckDB expression: posting-time text -> UTC timestamp, NULL when invalid.
PARSED_DT_SQL = f"""(CASE WHEN regexp_matches(dt, {POSTING_TIME_PATTERN_SQL}) THEN
    try_cast(regexp_extract(dt, {POSTING_TIME_PATTERN_SQL}, 1) || ' ' || regexp_extract(dt, {POSTING_TIME_PATTERN_SQL}, 2) AS TIMESTAMP)
    - to_seconds(CASE WHEN regexp_extract(dt, {POSTING_TIME_PATTERN_SQL}, 3) IN ('', 'Z') THEN 0
        ELSE (CASE WHEN substr(regexp_extract(dt, {POSTING_TIME_PATTERN_SQL}, 3), 1, 1) = '-' THEN -1 ELSE 1 END)
             * (CAST(substr(regexp_extract(dt, {POSTING_TIME_PATTERN_SQL}, 3), 2, 2) AS INT) * 3600
                + CAST(substr(regexp_extract(dt, {POSTING_TIME_PATTERN_SQL}, 3), 5, 2) AS INT) * 60) END)
  END)"""

# DuckDB SQL select list of cleaned order lines (string fill policy).
CLEANED_COLUMNS_SQL = f"""order_id, line_id, coalesce(type, 'UNKNOWN') AS type, {PARSED_DT_SQL} AS dt,
  pos_site_id, sku_id, fscldt_id, price_substate_id, sales_units, sales_dollars, discount_dollars,
  original_order_id, original_line_id"""

# DuckDB SQL for cleaned order lines.
CLEAN_TRANSACTIONS_SQL = f"""
SELECT {CLEANED_COLUMNS_SQL}
FROM fact_transactions WHERE order_id IS NOT NULL AND line_id IS NOT NULL
"""

# DuckDB SQL for order lines cleaned with the fill by type.
CLEAN_TRANSACTIONS_TYPED_SQL = f"""
SELECT order_id, line_id, coalesce(type, 'UNKNOWN') AS type, {PARSED_DT_SQL} AS dt,
  coalesce(pos_site_id, 0) AS pos_site_id, coalesce(sku_id, 0) AS sku_id,
  coalesce(fscldt_id, 0) AS fscldt_id, coalesce(price_substate_id, 0) AS price_substate_id,
  coalesce(sales_units, 0.00) AS sales_units, coalesce(sales_dollars, 0.00) AS sales_dollars,
  coalesce(discount_dollars, 0.00) AS discount_dollars,
  coalesce(original_order_id, 0) AS original_order_id, coalesce(original_line_id, 0) AS original_line_id
FROM fact_transactions WHERE order_id IS NOT NULL AND line_id IS NOT NULL
"""

# DuckDB SQL for the posting-time normalisation of every order line.
NORMALIZE_TIMESTAMP_SQL = f"""
SELECT order_id, line_id, dt AS dt_text, {PARSED_DT_SQL} AS dt FROM fact_transactions
"""

# DuckDB SQL collapsing exact repeated cleaned lines.
DEDUPE_TRANSACTIONS_SQL = f"""
SELECT *, count(*) AS n_copies FROM ({CLEAN_TRANSACTIONS_SQL}) c
GROUP BY ALL
"""

# DuckDB SQL for the first ten cleaned lines in all-column order.
PREVIEW_TRANSACTIONS_SQL = f"""
SELECT * FROM ({CLEAN_TRANSACTIONS_SQL}) c
ORDER BY order_id NULLS FIRST, line_id NULLS FIRST, type NULLS FIRST, dt NULLS FIRST,
  pos_site_id NULLS FIRST, sku_id NULLS FIRST, fscldt_id NULLS FIRST, price_substate_id NULLS FIRST,
  sales_units NULLS FIRST, sales_dollars NULLS FIRST, discount_dollars NULLS FIRST,
  original_order_id NULLS FIRST, original_line_id NULLS FIRST
LIMIT 10
"""

# DuckDB SQL for lines posted after their business day.
LATE_POSTED_LINES_SQL = f"""
SELECT order_id, line_id, fscldt_id, dt, days_late FROM (
  SELECT order_id, line_id, fscldt_id, {PARSED_DT_SQL} AS dt,
         CAST(date_diff('day',
              try_strptime(CAST(fscldt_id AS VARCHAR), '%Y%m%d')::DATE,
              CAST({PARSED_DT_SQL} AS DATE)) AS INT) AS days_late
  FROM fact_transactions
  WHERE order_id IS NOT NULL AND line_id IS NOT NULL
    AND regexp_matches(CAST(fscldt_id AS VARCHAR), '^\\d{{8}}$')
) WHERE days_late > 0
"""

# White space removed by the type profile: ASCII white space, Unicode separators and
# the other characters Unicode treats as white space.
UNICODE_SPACE_CLASS = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]"

# DuckDB SQL for the profile of raw type values.
TRANSACTION_TYPE_PROFILE_SQL = f"""
SELECT type,
       lower(regexp_replace(regexp_replace(type, '^{UNICODE_SPACE_CLASS}+', ''), '{UNICODE_SPACE_CLASS}+$', '')) AS normalized,
       CAST(length(type) AS INT) AS n_chars,
       count(*) AS n
FROM fact_transactions GROUP BY type
"""

# DuckDB SQL for merging the batch into staged lines by key.
UPSERT_STAGED_TRANSACTIONS_SQL = f"""
WITH staged AS ({CLEAN_TRANSACTIONS_SQL}),
     batch AS (SELECT {CLEANED_COLUMNS_SQL} FROM transactions_batch
               WHERE order_id IS NOT NULL AND line_id IS NOT NULL)
SELECT * FROM staged s
WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.order_id = s.order_id AND b.line_id = s.line_id)
UNION ALL
SELECT * FROM batch
"""


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines cleaned as the cleaning job does (string fill)."""
    ensure_utc(spark)
    return clean_lines(read_table(spark, data_dir, "fact_transactions"))


def clean_transactions_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines cleaned with the documented fill by type."""
    ensure_utc(spark)
    return clean_lines(read_table(spark, data_dir, "fact_transactions"), policy="typed")


def normalize_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line's raw posting-time text beside its parsed UTC timestamp."""
    ensure_utc(spark)
    fact = read_table(spark, data_dir, "fact_transactions")
    return fact.select("order_id", "line_id", F.col("dt").alias("dt_text"), parse_posting_time("dt").alias("dt"))


def dedupe(df: DataFrame) -> DataFrame:
    """One row per distinct row (NULL equal to NULL) with ``n_copies``.

    Few rows have copies, so grouping them before the shuffle would only hold a
    whole part of a file in memory.  Copies meet first, in tasks of bounded size.
    """
    return met_by(df, df.columns, df.count()).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n_copies"))


def dedupe_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated cleaned order lines collapsed into one row each, with the copy count."""
    ensure_utc(spark)
    return dedupe(clean_lines(read_table(spark, data_dir, "fact_transactions")))


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """First ``n`` rows in ascending order of all columns (NULLs first): a top-k, not a sort."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in df.columns]).limit(n)


def preview_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten cleaned order lines in a repeatable order, for a quick look."""
    ensure_utc(spark)
    return preview(clean_lines(read_table(spark, data_dir, "fact_transactions")))


def late_posted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose posting date (UTC) falls after their business day."""
    ensure_utc(spark)
    fact = drop_null_keys(read_table(spark, data_dir, "fact_transactions"), FACT_TRANSACTIONS.keys)
    dt = parse_posting_time("dt")
    lines = fact.select("order_id", "line_id", "fscldt_id", dt.alias("dt"))
    days_late = F.datediff(F.to_date("dt"), day_key_to_date("fscldt_id")).cast("int")
    return lines.withColumn("days_late", days_late).filter(F.col("days_late") > 0)


def normalized_text(col) -> F.Column:
    """Leading and trailing Unicode white space removed, lower-cased."""
    stripped = F.regexp_replace(F.regexp_replace(col, f"^{UNICODE_SPACE_CLASS}+", ""), f"{UNICODE_SPACE_CLASS}+$", "")
    return F.lower(stripped)


def transaction_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw type values with counts, a normalised form and their length."""
    fact = read_table(spark, data_dir, "fact_transactions")
    counts = fact.groupBy("type").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(
        "type",
        normalized_text(F.col("type")).alias("normalized"),
        F.length("type").cast("int").alias("n_chars"),
        "n",
    )


def export_cleaned_transactions(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Write cleaned lines as gzip CSV under ``<root>/fact_transactions/`` and read them back."""
    path = write_cleaned(lines, root, FACT_TRANSACTIONS.name)
    return read_cleaned(spark, path, lines.schema)


def export_cleaned_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned order lines after a round trip through gzip CSV files."""
    ensure_utc(spark)
    root = new_work_dir(spark, "transformed")
    return export_cleaned_transactions(spark, clean_lines(read_table(spark, data_dir, "fact_transactions")), root)


def staging_store(spark: SparkSession, root: str, lines: DataFrame) -> Store:
    """A store for order lines with the columns of ``lines``, laid out by business week."""
    columns = [f"{f.name} {f.dataType.simpleString()}" for f in lines.schema]
    return Store(spark, root, Table("lines", ", ".join([*columns, "business_week int"]), "business_week", ("fscldt_id",)))


def upsert_by_key(store: Store, batch: DataFrame, keys: tuple[str, ...]) -> None:
    """Batch rows replace every staged row with the same key; all batch rows are kept.

    Only business weeks that hold replaced rows are written anew, those of the
    batch gain files, and all changes count at once.  A rerun changes no row.
    """
    batch_keys = batch.select(*keys).distinct()
    first_keys = batch_keys.select(keys[0]).distinct()
    replaced = possibly_named(store.read("lines"), keys[0], first_keys).join(batch_keys, list(keys), "left_semi")
    weeks = [week for (week,) in replaced.select("business_week").distinct().collect()]
    # Most staged rows are clearly not in the batch, so only the others meet its keys.
    staged = with_hint(store.read("lines", weeks), keys[0], first_keys, "__doubtful")
    doubtful = staged.filter("__doubtful").join(batch_keys, list(keys), "left_anti")
    kept = staged.filter("NOT __doubtful").unionByName(doubtful).drop("__doubtful")
    store.commit(store.write("lines", kept.unionByName(batch.withColumn("business_week", business_week("fscldt_id"))), weeks))


def upsert_staged_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the batch into the staged order lines by (order_id, line_id), published atomically."""
    ensure_utc(spark)
    lines = clean_lines(read_table(spark, data_dir, "fact_transactions"))
    store = staging_store(spark, new_work_dir(spark, "staging-fact_transactions"), lines)
    store.commit(store.write("lines", lines.withColumn("business_week", business_week("fscldt_id"))))
    upsert_by_key(store, clean_lines(read_table(spark, data_dir, "transactions_batch")), FACT_TRANSACTIONS.keys)
    return store.read("lines").select(*TRANSACTION_COLUMNS)


def clean_all(spark: SparkSession, tables: dict[str, DataFrame], target_root: str, policy: str = "strings") -> DataFrame:
    """Clean each parsed extract and write it as gzip CSV under ``<target_root>/<table>/``.

    Returns one row per table with ``rows_read`` and ``rows_written``.
    """
    rows = [(name, n["rows_read"], n["rows_written"]) for name, n in clean_and_count(spark, tables, target_root, policy).items()]
    return spark.createDataFrame(rows, "table_name string, rows_read bigint, rows_written bigint")


def clean_and_count(spark: SparkSession, tables: dict[str, DataFrame], target_root: str, policy: str = "strings") -> dict[str, dict[str, int]]:
    """Clean and write tables as :func:`clean_all` does; returns each one's counts.

    They are ``rows_read``, ``rows_written`` and, for each text column that the fill sets, ``filled_<column>``:
    its missing values in the rows that staging takes.  All are counted while writing, so each input is read
    once.  Tables are cleaned side by side.
    """
    ensure_utc(spark)

    def clean_one(spec: TableSpec) -> dict:
        counts = Observation()
        complete = F.count_if(all_not_null(spec.keys))
        staged = all_not_null(spec.keys) & too_long(spec).isNull()
        filled = [F.count_if(staged & F.col(c.name).isNull()).alias(f"filled_{c.name}") for c in spec.columns if c.nullable and c.type == "string"]
        rows = tables[spec.name].observe(counts, F.count(F.lit(1)).alias("rows_read"), complete.alias("rows_written"), *filled)
        write_cleaned(clean_table(rows, spec, policy), target_root, spec.name)
        return counts.get

    return side_by_side(spark, {spec.name: partial(clean_one, spec) for spec in STAGING_TABLES})


def read_staging_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The ten retail tables of ``data_dir`` as parsed extracts."""
    return {spec.name: read_table(spark, data_dir, spec.name) for spec in STAGING_TABLES}


def read_extracts(spark: SparkSession, landing_root: str) -> dict[str, DataFrame]:
    """The ten extracts landed as ``<landing_root>/a.b.dlm.gz``, by table name."""
    return {spec.name: read_extract(spark, extract_path(landing_root, spec), spec) for spec in STAGING_TABLES}


def clean_extracts(spark: SparkSession, landing_root: str, target_root: str, policy: str = "strings") -> DataFrame:
    """Clean the ten extracts landed as ``<landing_root>/a.b.dlm.gz`` into gzip CSV under ``target_root``.

    Reports rows read and written per table.
    """
    return clean_all(spark, read_extracts(spark, landing_root), target_root, policy)

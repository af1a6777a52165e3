"""Checks a batch of order lines against all lines staged so far, before it is loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.cleaning import clean_transactions, staged_lines
from tillroll.operators.joins import possibly_named
from tillroll.plans.cleaning import CLEAN_TRANSACTIONS_SQL, CLEANED_COLUMNS_SQL
from tillroll.plans.store import Store, Table
from tillroll.session import ensure_utc, new_work_dir, read_table
from tillroll.specs import FACT_TRANSACTIONS

KEYS = list(FACT_TRANSACTIONS.keys)
#: One row for each staged line: its key, a digest of all its columns and its dollars.
RECORD = Table("staged_lines", "order_id bigint, line_id int, digest binary, dollars decimal(18,2), part int", "part", only_value=0)

_SAME_LINE = " AND ".join(f"b.{c} IS NOT DISTINCT FROM s.{c}" for c in FACT_TRANSACTIONS.column_names)
# DuckDB SQL for the finding on every key of the batch.
CHECK_BATCH_SQL = f"""
WITH staged AS ({CLEAN_TRANSACTIONS_SQL}),
     batch AS (SELECT {CLEANED_COLUMNS_SQL} FROM transactions_batch WHERE order_id IS NOT NULL AND line_id IS NOT NULL),
     b AS (SELECT b.order_id, b.line_id, count(*) AS n, sum(coalesce(b.sales_dollars, 0)) AS dollars, bool_and(s.order_id IS NOT NULL) AS all_staged
           FROM batch b LEFT JOIN (SELECT DISTINCT * FROM staged) s ON {_SAME_LINE} GROUP BY 1, 2),
     s AS (SELECT order_id, line_id, count(*) AS n, sum(coalesce(sales_dollars, 0)) AS dollars FROM staged GROUP BY 1, 2)
SELECT b.order_id, b.line_id, b.n AS batch_rows, coalesce(s.n, 0) AS staged_rows,
       CASE WHEN s.n IS NULL THEN 'new' WHEN b.all_staged THEN 'resent' ELSE 'changed' END AS finding,
       CAST(b.dollars - coalesce(s.dollars, 0) AS DECIMAL(18,2)) AS dollars_change
FROM b LEFT JOIN s ON b.order_id = s.order_id AND b.line_id = s.line_id
"""

# DuckDB SQL for the keys of the batch that more than one line has once it is loaded.
KEY_AUDIT_OF_NEW_BATCH_SQL = """
WITH staged AS (SELECT order_id, line_id FROM fact_transactions WHERE order_id IS NOT NULL AND line_id IS NOT NULL),
     batch AS (SELECT order_id, line_id FROM transactions_batch WHERE order_id IS NOT NULL AND line_id IS NOT NULL),
     n AS (SELECT order_id, line_id, count(*) AS n FROM (SELECT * FROM staged UNION ALL SELECT * FROM batch) GROUP BY 1, 2)
SELECT order_id, line_id, n, n - b.batch_rows AS staged_rows
FROM n JOIN (SELECT order_id, line_id, count(*) AS batch_rows FROM batch GROUP BY 1, 2) b USING (order_id, line_id) WHERE n > 1
"""


def line_digests(lines: DataFrame) -> DataFrame:
    """Cleaned lines as rows of the record; lines that agree in every column have the same digest."""
    texts = F.to_json(F.struct(*[F.col(c).cast("string") for c in FACT_TRANSACTIONS.column_names]))
    return lines.select(*KEYS, F.unhex(F.sha2(texts, 256)).alias("digest"), F.coalesce("sales_dollars", F.lit(0)).cast("decimal(18,2)").alias("dollars"))


class StagedRecord:
    """What is staged, in short, kept under ``root`` so that a check need not reread all staging."""

    def __init__(self, spark: SparkSession, root: str):
        self.store = Store(spark, root, RECORD)

    def add(self, lines: DataFrame, batch_id: str) -> bool:
        """Add the cleaned lines of a loaded batch; a batch added before changes nothing."""
        if self.store.committed(batch_id):
            return False
        return self.store.commit(self.store.write(RECORD.name, line_digests(lines)), commit_id=batch_id)

    def _staged(self, keys: DataFrame) -> DataFrame:
        """Rows of the record with one of the different ``keys``; only those of orders that may be among them are shuffled."""
        rows = possibly_named(self.store.read(RECORD.name), "order_id", keys.select("order_id").distinct())
        return rows.join(keys, KEYS, "left_semi")

    def check(self, lines: DataFrame) -> DataFrame:
        """For each key of a cleaned batch: its rows here and in staging, the finding and the change in dollars.

        A key is ``new`` if nothing is staged under it, ``resent`` if every line
        of the batch is staged exactly so, else ``changed``.
        """
        batch, staged = line_digests(lines), self._staged(lines.select(*KEYS).distinct())
        one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
        both = batch.select(*KEYS, "digest", one.alias("here"), none.alias("there"), "dollars").union(
            staged.select(*KEYS, "digest", none, one, -F.col("dollars"))
        )
        each = both.groupBy(*KEYS, "digest").agg(*[F.sum(c).alias(c) for c in ("here", "there", "dollars")])
        found = each.groupBy(*KEYS).agg(
            F.sum("here").alias("batch_rows"), F.sum("there").alias("staged_rows"),
            F.bool_and((F.col("here") == 0) | (F.col("there") > 0)).alias("all_staged"), F.sum("dollars").cast("decimal(18,2)").alias("dollars_change"),
        )
        finding = F.when(F.col("staged_rows") == 0, "new").when(F.col("all_staged"), "resent").otherwise("changed")
        return found.select(*KEYS, "batch_rows", "staged_rows", finding.alias("finding"), "dollars_change")

    def repeated_keys(self, lines: DataFrame) -> DataFrame:
        """Keys of a cleaned batch that more than one line will have once it is loaded: n rows, and those staged already.

        With the findings of earlier batches these are the findings of an audit
        of all staging; keys that the batch lacks keep their count.
        """
        batch = lines.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("here"))
        staged = self._staged(batch.select(*KEYS)).groupBy(*KEYS).agg(F.count(F.lit(1)).alias("there"))
        there = F.coalesce("there", F.lit(0))
        both = batch.join(staged, KEYS, "left").select(*KEYS, (F.col("here") + there).alias("n"), there.alias("staged_rows"))
        return both.filter(F.col("n") > 1)


def check_batch_before_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which lines of the batch are new, sent again or changed."""
    ensure_utc(spark)
    record = StagedRecord(spark, new_work_dir(spark, "staged-record"))
    record.add(clean_transactions(read_table(spark, data_dir, "fact_transactions")), "history")
    return record.check(clean_transactions(read_table(spark, data_dir, "transactions_batch")))


def key_audit_of_new_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated keys that loading the batch brings, found from the record of staged lines."""
    ensure_utc(spark)
    record = StagedRecord(spark, new_work_dir(spark, "staged-record"))
    record.add(clean_transactions(read_table(spark, data_dir, "fact_transactions")), "history")
    return record.repeated_keys(staged_lines(read_table(spark, data_dir, "transactions_batch")))

"""A lasting warehouse that takes in newly landed order-line files, one run per file.

Its staged lines, rejected lines, weekly totals and load history are tables of one
:class:`~tillroll.plans.store.Store`, and a load changes all of them in one commit.  A run
that stops earlier leaves files that nothing reads, and its file is loaded again.
Stored rows of weeks that a load doesn't touch stay as they are.  One writer at a time.
"""

from __future__ import annotations

import datetime as _dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import business_week
from tillroll.operators.aggregates import affected_weeks, weekly_sales as weekly_sales_of
from tillroll.operators.cleaning import clean_transactions
from tillroll.plans.store import Store, Table
from tillroll.plans.warehouse import REJECT_COLUMNS, rejects_of, split_too_long
from tillroll.plans.weekly import WEEKLY_SALES_COLUMNS, WEEKLY_SALES_SCHEMA, staged_table, utc_now
from tillroll.session import ensure_utc, utc_literal
from tillroll.sources.landed import TRANSACTION_FILE_GLOB, ingest_transaction_lines, list_files, read_lines
from tillroll.specs import FACT_TRANSACTIONS, SALES_MEASURES

STAGED = staged_table("timestamp_ntz")
TOTALS = Table("weekly_sales", WEEKLY_SALES_SCHEMA, "fsclwk_id", sums=tuple(f"total_{m}" for m in SALES_MEASURES))
REJECTS = Table("rejects", f"{REJECT_COLUMNS}, load_year int", "load_year")
LOADS = Table("loads", "file_name string, weeks array<bigint>, loaded_at timestamp_ntz, load_year int", "load_year")
HISTORY = "opening history"


class SalesWarehouse:
    """Staged order lines and their weekly totals under ``root``, readable as the view ``name``."""

    def __init__(self, spark: SparkSession, root: str, name: str = "default.scheduled_weekly_sales"):
        ensure_utc(spark)
        self.spark = spark
        self.name = name
        self.store = Store(spark, root, STAGED, TOTALS, REJECTS, LOADS)
        self._point_view()

    def _point_view(self) -> None:
        self.spark.sql(f"""
            CREATE OR REPLACE VIEW {self.name} AS
            WITH touched AS (SELECT explode(weeks) AS week, file_name FROM ({self.store.rows_sql(LOADS.name)})),
            newest AS (SELECT week, max(file_name) AS last_file FROM touched GROUP BY week)
            SELECT t.*, n.last_file FROM ({self.store.rows_sql(TOTALS.name)}) t LEFT JOIN newest n ON t.fsclwk_id = n.week
        """)

    def loads(self) -> DataFrame:
        """Finished loads; the load of the history has no file name."""
        return self.store.read(LOADS.name).drop("load_year")

    def weekly_sales(self) -> DataFrame:
        """Current weekly totals, with the last file that touched each week."""
        return self.spark.table(self.name)

    def staged_lines(self) -> DataFrame:
        """Staged lines of every finished load."""
        return self.store.read(STAGED.name).drop("business_week")

    def rejects(self) -> DataFrame:
        """Rejected lines of every finished load."""
        return self.store.read(REJECTS.name).drop("load_year")

    def load(self, lines: DataFrame, calendar: DataFrame, file_name: str | None = None) -> bool:
        """Stage ``lines`` and add them to the totals of the weeks they touch; False if that file was loaded before.

        The sums of the new lines are stored beside the older ones, and readers add them up.
        So a load neither reads older lines nor rewrites the bulk of the totals.
        """
        load_id = file_name or HISTORY
        if self.store.committed(load_id):
            return False
        at = utc_now()
        good, bad = split_too_long(clean_transactions(lines), FACT_TRANSACTIONS)
        rejected = rejects_of(bad, FACT_TRANSACTIONS, at).withColumn("file_name", F.lit(file_name).cast("string"))
        rejects = self.store.write(REJECTS.name, rejected.withColumn("load_year", F.lit(at.year)))
        staging = self.store.write(STAGED.name, good.withColumn("business_week", business_week("fscldt_id")))
        staged = self.store.rows_of(staging)
        # There are at most 53 weeks for each year.
        weeks = sorted(r[0] for r in affected_weeks(staged, calendar).collect())
        totals = weekly_sales_of(staged, calendar).select(*WEEKLY_SALES_COLUMNS)
        entry = self.spark.range(1).select(
            F.lit(file_name).cast("string").alias("file_name"), F.array(*map(F.lit, weeks)).cast("array<bigint>").alias("weeks"),
            utc_literal(at).alias("loaded_at"), F.lit(at.year).alias("load_year"),
        )
        changes = [rejects, staging, self.store.add(TOTALS.name, totals, weeks), self.store.write(LOADS.name, entry)]
        self.store.commit(*changes, commit_id=load_id)
        self._point_view()
        return True

    def load_history(self, lines: DataFrame, calendar: DataFrame) -> None:
        """First load of an empty warehouse; later calls change nothing."""
        self.load(lines, calendar)

    def load_new_files(self, landing_root: str, calendar: DataFrame) -> list[str]:
        """Load each landed order-line file not loaded yet, by name; returns their names."""
        done = set(self.store.state()["ids"])
        new = [f for f in list_files(self.spark, landing_root, TRANSACTION_FILE_GLOB) if f not in done]
        for name in new:
            # A load reads its lines more than once.  Kept here, each is split and converted once; a filter on
            # the unkept ones would split the line again for every check of a field.
            lines = ingest_transaction_lines(read_lines(self.spark, landing_root, files=[name])).persist(StorageLevel.MEMORY_AND_DISK)
            try:
                self.load(lines, calendar, name)
            finally:
                lines.unpersist()
        return new

    def file_counts(self) -> dict[str, int]:
        """Data files that a full read of staging and of the aggregate opens."""
        return {FACT_TRANSACTIONS.name: self.store.file_count(STAGED.name), TOTALS.name: self.store.file_count(TOTALS.name)}

    def maintain(self, since: _dt.datetime) -> None:
        """Merge what many loads left for the same week, and remove files that only reads begun before ``since`` could need.

        No row changes.  A stopped upkeep leaves the warehouse as it was, and can be run again.
        """
        self.store.merge_files(STAGED.name, TOTALS.name, REJECTS.name, LOADS.name)
        self._point_view()
        self.store.remove_unused(since)

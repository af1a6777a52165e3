"""Weekly sales jobs over staged order lines and the fiscal calendar.

Each function taking ``(spark, data_dir)`` reads the Parquet tables in
``data_dir`` and returns the result as a DataFrame.
"""

from __future__ import annotations

import datetime as _dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import business_week, business_weeks
from tillroll.operators.aggregates import affected_weeks, exact_sum, stamp, weekly_sales as weekly_sales_of, weekly_sums
from tillroll.operators.cleaning import drop_null_keys, staged_lines
from tillroll.plans.jobs import AT_ONCE, side_by_side
from tillroll.plans.store import Change, Store, Table
from tillroll.session import (
    ensure_utc,
    lasting_work_dir,
    new_work_dir,
    read_table,
)
from tillroll.specs import FACT_TRANSACTIONS, MVIEW_WEEKLY_SALES, SALES_MEASURES, WEEKLY_SALES_GRAIN

WEEKLY_SALES_COLUMNS = list(WEEKLY_SALES_GRAIN) + [f"total_{m}" for m in SALES_MEASURES]
WEEKLY_SALES_TYPES = {c.name: c.type for c in MVIEW_WEEKLY_SALES.columns if c.name in WEEKLY_SALES_COLUMNS}
WEEKLY_SALES_SCHEMA = ", ".join(f"{c} {WEEKLY_SALES_TYPES[c]}" for c in WEEKLY_SALES_COLUMNS)

def weekly_sales_sql(source: str) -> str:
    """DuckDB SQL for the weekly sales aggregate over the lines of ``source``."""
    return f"""
SELECT f.pos_site_id, f.sku_id, c.fsclwk_id, f.price_substate_id,
       coalesce(f.type, 'UNKNOWN') AS type,
       CAST(SUM(f.sales_units) AS DECIMAL(18,2)) AS total_sales_units,
       CAST(SUM(f.sales_dollars) AS DECIMAL(18,2)) AS total_sales_dollars,
       CAST(SUM(f.discount_dollars) AS DECIMAL(18,2)) AS total_discount_dollars
FROM {source} f
JOIN hier_clnd c ON f.fscldt_id = c.fscldt_id
WHERE f.order_id IS NOT NULL AND f.line_id IS NOT NULL
  AND f.pos_site_id IS NOT NULL AND f.sku_id IS NOT NULL
  AND c.fsclwk_id IS NOT NULL AND f.price_substate_id IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
"""


# DuckDB SQL for the weekly sales aggregate over staged lines and the calendar.
WEEKLY_SALES_SQL = weekly_sales_sql("fact_transactions")

# DuckDB SQL for the weekly aggregate over staged lines plus the batch.
WEEKLY_SALES_WITH_BATCH_SQL = weekly_sales_sql(
    "(SELECT * FROM fact_transactions UNION ALL SELECT * FROM transactions_batch)"
)

# DuckDB SQL for the warehouse-script refresh, without the run-time stamp.
REFRESH_WEEKLY_SALES_TOTALS_SQL = f"""
WITH weeks AS (
  SELECT DISTINCT c.fsclwk_id FROM transactions_batch b JOIN hier_clnd c ON b.fscldt_id = c.fscldt_id
  WHERE b.order_id IS NOT NULL AND b.line_id IS NOT NULL AND c.fsclwk_id IS NOT NULL)
SELECT * FROM ({WEEKLY_SALES_SQL}) cur WHERE fsclwk_id NOT IN (SELECT fsclwk_id FROM weeks)
UNION ALL
SELECT * FROM ({weekly_sales_sql("transactions_batch")}) fresh
"""

# DuckDB SQL for the fiscal weeks a batch of lines touches.
AFFECTED_WEEKS_SQL = """
SELECT DISTINCT c.fsclwk_id
FROM transactions_batch b
JOIN hier_clnd c ON b.fscldt_id = c.fscldt_id
WHERE b.order_id IS NOT NULL AND b.line_id IS NOT NULL
"""

# DuckDB SQL for the control totals reconciling staged lines with the aggregate.
CONTROL_TOTALS_SQL = f"""
WITH agg AS ({WEEKLY_SALES_SQL})
SELECT (SELECT count(*) FROM fact_transactions WHERE order_id IS NOT NULL AND line_id IS NOT NULL) AS staged_rows,
       count(*) AS aggregate_rows,
       count(DISTINCT fsclwk_id) AS weeks,
       CAST(SUM(total_sales_units) AS DECIMAL(18,2)) AS units,
       CAST(SUM(total_sales_dollars) AS DECIMAL(18,2)) AS dollars,
       CAST(SUM(total_discount_dollars) AS DECIMAL(18,2)) AS discount
FROM agg
"""


def weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: weekly sales totals per site, SKU, fiscal week, price substate and type."""
    ensure_utc(spark)
    lines = staged_lines(read_table(spark, data_dir, "fact_transactions"))
    return weekly_sales_of(lines, read_table(spark, data_dir, "hier_clnd"))


def affected_weeks_of_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fiscal weeks a batch of staged lines touches; a refresh must replace them."""
    batch = drop_null_keys(read_table(spark, data_dir, "transactions_batch"), ("order_id", "line_id"))
    return affected_weeks(batch, read_table(spark, data_dir, "hier_clnd"), keep_null=True)


def weekly_sales_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row reconciling staged lines with the weekly aggregate built from them."""
    ensure_utc(spark)
    fact = read_table(spark, data_dir, "fact_transactions")
    staged_rows = drop_null_keys(fact, ("order_id", "line_id")).agg(F.count(F.lit(1))).scalar()
    totals = weekly_sales_of(staged_lines(fact), read_table(spark, data_dir, "hier_clnd")).agg(
        F.count(F.lit(1)).alias("aggregate_rows"),
        F.countDistinct("fsclwk_id").alias("weeks"),
        exact_sum("total_sales_units", "units"),
        exact_sum("total_sales_dollars", "dollars"),
        exact_sum("total_discount_dollars", "discount"),
    )
    return totals.select(staged_rows.cast("bigint").alias("staged_rows"), "*")


# ---------------------------------------------------------------------------
# The published aggregate: build, refresh, incremental refresh and backfill.
# ---------------------------------------------------------------------------

AGGREGATE_COLUMNS = MVIEW_WEEKLY_SALES.column_names

#: The aggregate's files are laid out by fiscal week, those of staged lines by business week.
AGGREGATE = Table("weekly_sales", ", ".join(f"{c.name} {c.type}" for c in MVIEW_WEEKLY_SALES.columns), "fsclwk_id")


def staged_table(dt_type: str = "string") -> Table:
    """Staged order lines, with ``business_week`` as the key of their layout."""
    types = {"int": "bigint"}
    columns = [f"{c.name} {dt_type if c.name == 'dt' else types.get(c.type, c.type)}" for c in FACT_TRANSACTIONS.columns]
    return Table("staged_lines", ", ".join([*columns, "business_week int"]), "business_week", ("fscldt_id",))


#: The days of each fiscal week as the aggregate last used them.
CALENDAR = Table("calendar", "fscldt_id bigint, fsclwk_id bigint, part int", "part")


def utc_now() -> _dt.datetime:
    """Current UTC wall-clock time, microsecond precision."""
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def later_than(t0: _dt.datetime) -> _dt.datetime:
    """A run time strictly after ``t0``."""
    return max(utc_now(), t0 + _dt.timedelta(microseconds=1))


def build_aggregate(lines: DataFrame, calendar: DataFrame, at) -> DataFrame:
    """Rows of the aggregate table: weekly sums of ``lines`` stamped with ``at``."""
    return stamp(weekly_sales_of(lines, calendar), at).select(*AGGREGATE_COLUMNS)


def days_of_weeks(calendar: DataFrame, weeks: DataFrame) -> list[int]:
    """Business days of fiscal weeks; there are at most 366 for each year."""
    days = calendar.select("fscldt_id", "fsclwk_id").join(weeks, "fsclwk_id", "left_semi").select("fscldt_id")
    return sorted(r[0] for r in days.filter(F.col("fscldt_id").isNotNull()).distinct().collect())


def lines_in_weeks(lines: DataFrame, calendar: DataFrame, weeks: DataFrame) -> DataFrame:
    """Lines whose business day falls in one of ``weeks``.

    The days become a literal ``IN`` filter on ``fscldt_id`` that reaches the
    Parquet scan, so row groups of other days are skipped.
    """
    return lines.filter(F.col("fscldt_id").isin(days_of_weeks(calendar, weeks)))


def weeks_anew(staged: DataFrame, calendar: DataFrame, weeks: DataFrame, at) -> DataFrame:
    """Aggregate rows of ``weeks`` alone, computed from ``staged`` and stamped with ``at``."""
    # A day can lie in two weeks, so the calendar too is restricted to the wanted ones.
    return build_aggregate(lines_in_weeks(staged, calendar, weeks), calendar.join(weeks, "fsclwk_id", "left_semi"), at)


class WeeklySalesTable:
    """The weekly sales aggregate, its staged lines and its calendar under ``root``.

    ``view`` is the catalog name readers use; it is repointed at each publish.
    A publish writes only the weeks it changes: files of other weeks stay as they are.
    """

    def __init__(self, spark: SparkSession, root: str, view: str = "default.mview_weekly_sales"):
        self.spark = spark
        self.view = view
        self.store = Store(spark, root, AGGREGATE, staged_table(), CALENDAR)

    def create_if_absent(self) -> None:
        """Create the (empty) table in the catalog when nothing was published yet."""
        if not self.store.state()["tables"]:
            typed_nulls = ", ".join(f"CAST(NULL AS {c.type}) AS `{c.name}`" for c in MVIEW_WEEKLY_SALES.columns)
            self.spark.sql(f"CREATE VIEW IF NOT EXISTS {self.view} AS SELECT {typed_nulls} WHERE false")

    def publish(self, rows: DataFrame, weeks: list[int] | None = None, calendar: DataFrame | None = None) -> None:
        """Replace ``weeks`` (None: all) by ``rows``, and keep ``calendar`` if given, in one step."""
        changes = [self.store.write(AGGREGATE.name, rows, weeks)]
        if calendar is not None:
            changes.append(self.store.write(CALENDAR.name, calendar.withColumn("part", F.lit(0)), None))
        self.store.commit(*changes)
        self.store.point_view(self.view, AGGREGATE.name)

    def current(self) -> DataFrame:
        """The current rows; an empty, typed frame before the first publish."""
        return self.store.read(AGGREGATE.name)

    def stage(self, lines: DataFrame, batch_id: str) -> bool:
        """Append order lines to staging; a batch that has been staged before changes nothing."""
        if self.store.committed(batch_id):
            return False
        return self.store.commit(self.store.write("staged_lines", lines.withColumn("business_week", business_week("fscldt_id"))), commit_id=batch_id)

    def staged(self, days: list[int] | None = None) -> DataFrame:
        """Staged lines as the aggregate sees them; with ``days``, only files of their weeks are opened."""
        rows = self.store.read("staged_lines", None if days is None else business_weeks(days))
        return staged_lines(rows if days is None else rows.filter(F.col("fscldt_id").isin(days))).drop("business_week")

    def refresh(self, calendar: DataFrame, at, changed: DataFrame, staged: DataFrame | None = None) -> DataFrame:
        """Replace the weeks that ``changed`` lines touch by sums over ``staged`` (default: all staged lines).

        Weeks are taken before the NULL filters, so a touched week whose lines
        all fail them ends up empty.
        """
        weeks = affected_weeks(changed, calendar)
        if staged is None:
            staged = self.staged(days_of_weeks(calendar, weeks))
        self.publish(weeks_anew(staged, calendar, weeks, at), [r[0] for r in weeks.collect()])
        return self.current()

    def correct_calendar(self, corrected: DataFrame, lines: DataFrame, at) -> list[int]:
        """Recompute the weeks whose days differ between the kept calendar and ``corrected``; returns them.

        The corrected calendar is kept with the new rows.  Applied again, it changes nothing.
        """
        old = days_by_week(self.store.read(CALENDAR.name)).withColumnRenamed("days", "old_days")
        both = old.join(days_by_week(corrected), "fsclwk_id", "full")
        weeks = sorted(r[0] for r in both.filter(~F.col("days").eqNullSafe(F.col("old_days"))).select("fsclwk_id").collect())
        if weeks:
            changed = self.spark.createDataFrame([(w,) for w in weeks], "fsclwk_id bigint")
            self.publish(weeks_anew(lines, corrected, changed, at), weeks, corrected)
        return weeks


def days_by_week(calendar: DataFrame) -> DataFrame:
    """fsclwk_id and the sorted list of its business days, repeats included; a calendar lists at most some days twice."""
    known = calendar.filter("fsclwk_id IS NOT NULL AND fscldt_id IS NOT NULL")
    return known.groupBy(F.col("fsclwk_id").cast("bigint").alias("fsclwk_id")).agg(F.sort_array(F.collect_list(F.col("fscldt_id").cast("bigint"))).alias("days"))


def build_weekly_sales_table(spark: SparkSession, table: WeeklySalesTable, lines: DataFrame, calendar: DataFrame, at) -> DataFrame:
    """Initial load: create the table if absent and publish the full aggregate (a rerun replaces it)."""
    ensure_utc(spark)
    table.create_if_absent()
    table.publish(build_aggregate(lines, calendar, at), calendar=calendar)
    return table.current()


def build_weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initial load of the weekly sales aggregate, stamped with the run time."""
    table = WeeklySalesTable(spark, new_work_dir(spark, "mview_weekly_sales"))
    lines = staged_lines(read_table(spark, data_dir, "fact_transactions"))
    return build_weekly_sales_table(spark, table, lines, read_table(spark, data_dir, "hier_clnd"), utc_now())


def refresh_weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh as the warehouse script does, with only the batch staged.

    The current aggregate is built from the staged history at ``t0``; then the
    weeks the batch touches are deleted and replaced by the batch's own weekly
    sums at ``t1``, in one publish.
    """
    ensure_utc(spark)
    calendar = read_table(spark, data_dir, "hier_clnd")
    table = WeeklySalesTable(spark, new_work_dir(spark, "mview_weekly_sales"))
    t0 = utc_now()
    build_weekly_sales_table(spark, table, staged_lines(read_table(spark, data_dir, "fact_transactions")), calendar, t0)
    batch = staged_lines(read_table(spark, data_dir, "transactions_batch"))
    return table.refresh(calendar, later_than(t0), batch, batch)


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled, rerunnable refresh after a new batch is appended to staging."""
    ensure_utc(spark)
    table = WeeklySalesTable(spark, new_work_dir(spark, "incremental"))
    calendar = read_table(spark, data_dir, "hier_clnd")
    t0 = utc_now()
    table.stage(read_table(spark, data_dir, "fact_transactions"), "history")
    build_weekly_sales_table(spark, table, table.staged(), calendar, t0)
    return refresh_with_batch(table, read_table(spark, data_dir, "transactions_batch"), "batch", calendar, later_than(t0))


def refresh_with_batch(table: WeeklySalesTable, batch: DataFrame, batch_id: str, calendar: DataFrame, at) -> DataFrame:
    """Stage a batch and recompute, from all staged lines, only the weeks it touches.

    After a stop, or for a batch sent twice, running it again gives the same totals.
    """
    table.stage(batch, batch_id)
    return table.refresh(calendar, at, staged_lines(batch))


def backfill_weeks(table: WeeklySalesTable, calendar: DataFrame, stop_after: int | None = None) -> DataFrame:
    """Build the aggregate from staged lines by fiscal week, resumably.

    Each week's rows are written by a job of their own and recorded in one commit, in
    ascending order, so a rerun skips finished weeks and a stopped one resumes at the
    first unfinished week.
    Each week's job opens only the files of that week's business days.
    ``stop_after`` stops after that many weeks (to test resuming).
    """
    ensure_utc(table.spark)
    # Weeks without lines produce no rows, so only weeks the lines touch are planned.
    touched = affected_weeks(table.staged(), calendar)
    plan: dict[int, list[int]] = {}
    for r in calendar.join(touched, "fsclwk_id", "left_semi").select("fsclwk_id", "fscldt_id").distinct().collect():
        plan.setdefault(int(r[0]), []).append(int(r[1]))
    done = set(table.store.state()["ids"])

    def write_week(week: int) -> Change:
        days = calendar.filter(F.col("fsclwk_id") == week).select("fscldt_id", "fsclwk_id")
        rows = weekly_sums(table.staged(plan[week]).join(days, "fscldt_id"))
        return table.store.write(AGGREGATE.name, stamp(rows, utc_now()), [week])

    left = [w for w in sorted(plan) if f"week {w}" not in done][:stop_after]
    for k in range(0, len(left), AT_ONCE):
        # One week is too little work for a cluster, so the next ones are written at the same time.
        written = side_by_side(table.spark, {f"week {week}": partial(write_week, week) for week in left[k : k + AT_ONCE]})
        for name, change in written.items():
            table.store.commit(change, commit_id=name)
    return table.current().select(*WEEKLY_SALES_COLUMNS)


def backfill_weeks_resumable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-by-week rebuild of the weekly sales aggregate that resumes where it stopped.

    Its folder is named after the input files, so a rerun over the same files
    finds the staged lines and finished weeks of a stopped one.
    """
    fact, calendar = read_table(spark, data_dir, "fact_transactions"), read_table(spark, data_dir, "hier_clnd")
    table = WeeklySalesTable(spark, lasting_work_dir(spark, "backfill", fact, calendar))
    table.stage(fact, "history")
    return backfill_weeks(table, calendar)

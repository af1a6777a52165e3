"""Sales, margin, returns and calendar reports over staged order lines.

Every report starts from the staged lines (keys present, missing type as
'UNKNOWN'); most join the fiscal calendar and apply the aggregate's NULL
filters first.  Dimension attributes come through broadcasts,
with pre-aggregation before the join when a dimension is too big to
broadcast.  Windows run over already-aggregated rows (at most one per SKU or
site and week), never over raw lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import day_key_to_date
from tillroll.operators.aggregates import (
    MEASURE_SCALE,
    TOTAL_TYPE,
    affected_weeks,
    exact_sum,
    qualifying_lines,
    weekly_sales as weekly_sales_of,
)
from tillroll.operators.cleaning import all_not_null, staged_lines
from tillroll.operators.joins import sum_through_dimension, with_calendar
from tillroll.plans.weekly import WEEKLY_SALES_SQL, WEEKLY_SALES_WITH_BATCH_SQL, lines_in_weeks
from tillroll.session import ensure_utc, read_table
from tillroll.specs import SALES_MEASURES, WEEKLY_SALES_GRAIN

MEASURE_SUMS = {f"total_{m}": m for m in SALES_MEASURES}
TOTALS = list(MEASURE_SUMS)

# DuckDB SQL for staged lines: keys present, missing type as 'UNKNOWN'.
LINES_SQL = (
    "SELECT * REPLACE (coalesce(type, 'UNKNOWN') AS type) FROM fact_transactions "
    "WHERE order_id IS NOT NULL AND line_id IS NOT NULL"
)

# DuckDB SQL for staged lines joined to the calendar with the aggregate's NULL filters.
QUALIFYING_SQL = f"""SELECT f.*, c.fsclwk_id, c.fsclmth_id, c.fsclqrtr_id, c.fsclyr_id, c.ssn_id
FROM ({LINES_SQL}) f JOIN hier_clnd c ON f.fscldt_id = c.fscldt_id
WHERE f.pos_site_id IS NOT NULL AND f.sku_id IS NOT NULL AND c.fsclwk_id IS NOT NULL
  AND f.price_substate_id IS NOT NULL"""

# DuckDB SQL select list of the three exact totals.
TOTALS_SQL = (
    "CAST(SUM(sales_units) AS DECIMAL(18,2)) AS total_sales_units, "
    "CAST(SUM(sales_dollars) AS DECIMAL(18,2)) AS total_sales_dollars, "
    "CAST(SUM(discount_dollars) AS DECIMAL(18,2)) AS total_discount_dollars"
)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return staged_lines(read_table(spark, data_dir, "fact_transactions"))


def _calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hier_clnd")


def _qualifying(spark: SparkSession, data_dir: str, columns: tuple[str, ...] = ("fsclwk_id",)) -> DataFrame:
    return qualifying_lines(_lines(spark, data_dir), _calendar(spark, data_dir), columns)


def _totals(df: DataFrame, keys: list[str], count_as: str | None = None) -> DataFrame:
    aggs = [exact_sum(m, f"total_{m}", scale=MEASURE_SCALE) for m in SALES_MEASURES]
    if count_as:
        aggs.insert(0, F.count(F.lit(1)).alias(count_as))
    return df.groupBy(*keys).agg(*aggs)


def _bigint(*names: str) -> list[Column]:
    return [F.col(n).cast("bigint").alias(n) for n in names]


def _decimal_totals() -> list[Column]:
    return [F.col(t).cast(TOTAL_TYPE).alias(t) for t in TOTALS]


# ---------------------------------------------------------------------------
# Rollups of the weekly aggregate through dimensions and the calendar.
# ---------------------------------------------------------------------------

WEEKLY_SALES_BY_DEPARTMENT_SQL = f"""
SELECT q.fsclwk_id, p.dept_id, {TOTALS_SQL}
FROM ({QUALIFYING_SQL}) q LEFT JOIN hier_prod p ON q.sku_id = p.sku_id
GROUP BY 1, 2
"""


def weekly_sales_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly sales totals per department (NULL department for unknown SKUs)."""
    lines = _qualifying(spark, data_dir)
    out = sum_through_dimension(
        lines, read_table(spark, data_dir, "hier_prod"), "sku_id", "sku_id", ("dept_id",), ("fsclwk_id", "dept_id"), MEASURE_SUMS
    )
    return out.select(*_bigint("fsclwk_id", "dept_id"), *_decimal_totals())


WEEKLY_SALES_BY_CHANNEL_SQL = f"""
SELECT q.fsclwk_id, s.chnl_id, s.subchnl_id, {TOTALS_SQL}
FROM ({QUALIFYING_SQL}) q LEFT JOIN hier_possite s ON q.pos_site_id = s.site_id
GROUP BY 1, 2, 3
"""


def weekly_sales_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly sales totals per sales channel and subchannel of the site."""
    lines = _qualifying(spark, data_dir)
    out = sum_through_dimension(
        lines,
        read_table(spark, data_dir, "hier_possite"),
        "pos_site_id",
        "site_id",
        ("chnl_id", "subchnl_id"),
        ("fsclwk_id", "chnl_id", "subchnl_id"),
        MEASURE_SUMS,
    )
    return out.select(*_bigint("fsclwk_id", "chnl_id", "subchnl_id"), *_decimal_totals())


WEEKLY_SALES_BY_REGION_SQL = f"""
SELECT q.fsclwk_id, r.rgn, r.dstr, {TOTALS_SQL}
FROM ({QUALIFYING_SQL}) q LEFT JOIN hier_rtlloc r ON q.pos_site_id = r.str
GROUP BY 1, 2, 3
"""


def weekly_sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly sales totals per store region and district (NULL for digital and unknown sites)."""
    lines = _qualifying(spark, data_dir)
    out = sum_through_dimension(
        lines, read_table(spark, data_dir, "hier_rtlloc"), "pos_site_id", "str", ("rgn", "dstr"), ("fsclwk_id", "rgn", "dstr"), MEASURE_SUMS
    )
    return out.select(*_bigint("fsclwk_id", "rgn", "dstr"), *_decimal_totals())


SALES_BY_SEASON_SQL = f"""
SELECT q.ssn_id, p.dept_id, {TOTALS_SQL}
FROM ({QUALIFYING_SQL}) q LEFT JOIN hier_prod p ON q.sku_id = p.sku_id
GROUP BY 1, 2
"""


def sales_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales totals per fiscal season and department."""
    lines = _qualifying(spark, data_dir, ("fsclwk_id", "ssn_id"))
    out = sum_through_dimension(
        lines, read_table(spark, data_dir, "hier_prod"), "sku_id", "sku_id", ("dept_id",), ("ssn_id", "dept_id"), MEASURE_SUMS
    )
    return out.select(*_bigint("ssn_id", "dept_id"), *_decimal_totals())


SALES_BY_PRICE_STATE_SQL = f"""
SELECT q.fsclwk_id, ps.state_id, {TOTALS_SQL}
FROM ({QUALIFYING_SQL}) q
LEFT JOIN hier_pricestate ps ON trim(ps.substate_id) = CAST(q.price_substate_id AS VARCHAR)
GROUP BY 1, 2
"""


def sales_by_price_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly totals per price state, linking integer substates to the text-keyed price dimension."""
    lines = _qualifying(spark, data_dir).withColumn("substate_text", F.col("price_substate_id").cast("string"))
    states = read_table(spark, data_dir, "hier_pricestate").select(
        F.trim(F.col("substate_id")).alias("substate_key"), "state_id"
    )
    out = sum_through_dimension(
        lines, states, "substate_text", "substate_key", ("state_id",), ("fsclwk_id", "state_id"), MEASURE_SUMS
    )
    return out.select(*_bigint("fsclwk_id"), "state_id", *_decimal_totals())


SALES_BY_FISCAL_MONTH_SQL = f"""
SELECT pos_site_id, fsclmth_id, count(*) AS n_lines, {TOTALS_SQL}
FROM ({QUALIFYING_SQL}) q GROUP BY 1, 2
"""


def sales_by_fiscal_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales totals and line counts per site and fiscal month."""
    out = _totals(_qualifying(spark, data_dir, ("fsclwk_id", "fsclmth_id")), ["pos_site_id", "fsclmth_id"], "n_lines")
    return out.select(*_bigint("pos_site_id", "fsclmth_id"), "n_lines", *TOTALS)


DAILY_SALES_BY_SITE_SQL = f"""
SELECT fscldt_id, pos_site_id, count(*) AS n_lines, {TOTALS_SQL}
FROM ({LINES_SQL}) l WHERE fscldt_id IS NOT NULL AND pos_site_id IS NOT NULL
GROUP BY 1, 2
"""


def daily_sales_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales totals per site on business days, without the calendar."""
    lines = _lines(spark, data_dir).filter(all_not_null(("fscldt_id", "pos_site_id")))
    out = _totals(lines, ["fscldt_id", "pos_site_id"], "n_lines")
    return out.select(*_bigint("fscldt_id", "pos_site_id"), "n_lines", *TOTALS)


FISCAL_PERIOD_ROLLUP_SQL = f"""
SELECT level, period_id, count(*) AS n_lines, {TOTALS_SQL} FROM (
  SELECT 'week' AS level, fsclwk_id AS period_id, sales_units, sales_dollars, discount_dollars FROM ({QUALIFYING_SQL}) a
  UNION ALL SELECT 'month', fsclmth_id, sales_units, sales_dollars, discount_dollars FROM ({QUALIFYING_SQL}) b
  UNION ALL SELECT 'quarter', fsclqrtr_id, sales_units, sales_dollars, discount_dollars FROM ({QUALIFYING_SQL}) c
  UNION ALL SELECT 'year', fsclyr_id, sales_units, sales_dollars, discount_dollars FROM ({QUALIFYING_SQL}) d
) GROUP BY 1, 2
"""

FISCAL_LEVELS = (("week", "fsclwk_id"), ("month", "fsclmth_id"), ("quarter", "fsclqrtr_id"), ("year", "fsclyr_id"))


def fiscal_period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals at every fiscal level (week, period, quarter, year) from one scan.

    Lines are summed by business day first; only these few sums meet the
    calendar and are expanded into levels.
    """
    periods = [c for _, c in FISCAL_LEVELS]
    grain = all_not_null(("pos_site_id", "sku_id", "price_substate_id", "fscldt_id"))
    days = _totals(_lines(spark, data_dir).filter(grain), ["fscldt_id"], "n_lines")
    sums = with_calendar(days, _calendar(spark, data_dir), tuple(periods)).filter(F.col("fsclwk_id").isNotNull())
    pairs = F.array(*[F.struct(F.lit(level).alias("level"), F.col(c).cast("bigint").alias("period_id")) for level, c in FISCAL_LEVELS])
    expanded = sums.select(F.explode(pairs).alias("p"), "n_lines", *TOTALS).groupBy("p.level", "p.period_id")
    return expanded.agg(F.sum("n_lines").alias("n_lines"), *[exact_sum(t, t) for t in TOTALS])


# ---------------------------------------------------------------------------
# Week-over-week, year-to-date, moving and prior-year views.
# ---------------------------------------------------------------------------


def _site_week_dollars(spark: SparkSession, data_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    lines = _qualifying(spark, data_dir, ("fsclwk_id",) + extra)
    aggs = [exact_sum("sales_dollars", "week_dollars")] + [F.max(c).alias(c) for c in extra]
    return lines.groupBy("pos_site_id", "fsclwk_id").agg(*aggs)


def calendar_week_index(calendar: DataFrame) -> DataFrame:
    """(fsclwk_id, week_index): distinct non-NULL calendar weeks numbered in ascending order.

    The calendar is small and bounded, so a single ordered window over its
    distinct weeks is cheap.
    """
    weeks = calendar.select(F.col("fsclwk_id").cast("bigint").alias("fsclwk_id")).filter(F.col("fsclwk_id").isNotNull()).distinct()
    return weeks.withColumn("week_index", F.row_number().over(Window.orderBy("fsclwk_id")))


FISCAL_YEAR_TO_DATE_SALES_SQL = f"""
WITH w AS (
  SELECT pos_site_id, fsclwk_id, max(fsclyr_id) AS fsclyr_id, CAST(SUM(sales_dollars) AS DECIMAL(18,2)) AS week_dollars
  FROM ({QUALIFYING_SQL}) q GROUP BY 1, 2)
SELECT pos_site_id, fsclyr_id, fsclwk_id, week_dollars,
       CAST(SUM(week_dollars) OVER (PARTITION BY pos_site_id, fsclyr_id ORDER BY fsclwk_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS ytd_dollars
FROM w
"""


def fiscal_year_to_date_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running fiscal-year-to-date sales dollars per site, week by week."""
    weeks = _site_week_dollars(spark, data_dir, ("fsclyr_id",))
    running = Window.partitionBy("pos_site_id", "fsclyr_id").orderBy("fsclwk_id").rowsBetween(Window.unboundedPreceding, 0)
    return weeks.select(
        *_bigint("pos_site_id", "fsclyr_id", "fsclwk_id"),
        "week_dollars",
        F.sum("week_dollars").over(running).cast(TOTAL_TYPE).alias("ytd_dollars"),
    )


WEEK_INDEX_SQL = "SELECT fsclwk_id, row_number() OVER (ORDER BY fsclwk_id) AS week_index FROM (SELECT DISTINCT fsclwk_id FROM hier_clnd WHERE fsclwk_id IS NOT NULL)"

WEEK_OVER_WEEK_SALES_SQL = f"""
WITH w AS (
  SELECT pos_site_id, fsclwk_id, CAST(SUM(sales_dollars) AS DECIMAL(18,2)) AS week_dollars
  FROM ({QUALIFYING_SQL}) q GROUP BY 1, 2),
idx AS ({WEEK_INDEX_SQL}),
wi AS (SELECT w.*, idx.week_index FROM w JOIN idx USING (fsclwk_id))
SELECT cur.pos_site_id, cur.fsclwk_id, cur.week_dollars, prev.week_dollars AS prev_week_dollars,
       CAST(cur.week_dollars - prev.week_dollars AS DECIMAL(18,2)) AS change_dollars
FROM wi cur LEFT JOIN wi prev ON prev.pos_site_id = cur.pos_site_id AND prev.week_index = cur.week_index - 1
"""


def week_over_week_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's weekly sales dollars beside its dollars in the previous calendar week."""
    weeks = _site_week_dollars(spark, data_dir).join(calendar_week_index(_calendar(spark, data_dir)), "fsclwk_id")
    previous = Window.partitionBy("pos_site_id").orderBy("week_index").rangeBetween(-1, -1)
    prev = F.sum("week_dollars").over(previous).cast(TOTAL_TYPE)
    out = weeks.select("pos_site_id", "fsclwk_id", "week_dollars", prev.alias("prev_week_dollars"))
    return out.select(
        *_bigint("pos_site_id", "fsclwk_id"),
        "week_dollars",
        "prev_week_dollars",
        (F.col("week_dollars") - F.col("prev_week_dollars")).cast(TOTAL_TYPE).alias("change_dollars"),
    )


MOVING_FOUR_WEEK_SALES_SQL = f"""
WITH w AS (
  SELECT sku_id, fsclwk_id, CAST(SUM(sales_dollars) AS DECIMAL(18,2)) AS week_dollars
  FROM ({QUALIFYING_SQL}) q GROUP BY 1, 2),
idx AS ({WEEK_INDEX_SQL}),
wi AS (SELECT w.*, idx.week_index FROM w JOIN idx USING (fsclwk_id))
SELECT cur.sku_id, cur.fsclwk_id, cur.week_dollars,
       CAST((SELECT SUM(p.week_dollars) FROM wi p WHERE p.sku_id = cur.sku_id
             AND p.week_index BETWEEN cur.week_index - 3 AND cur.week_index) AS DECIMAL(18,2)) AS four_week_dollars
FROM wi cur
"""


def moving_four_week_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-calendar-week moving sales dollars per SKU, across fiscal years."""
    lines = _qualifying(spark, data_dir)
    weeks = lines.groupBy("sku_id", "fsclwk_id").agg(exact_sum("sales_dollars", "week_dollars"))
    indexed = weeks.join(calendar_week_index(_calendar(spark, data_dir)), "fsclwk_id")
    window = Window.partitionBy("sku_id").orderBy("week_index").rangeBetween(-3, 0)
    return indexed.select(
        *_bigint("sku_id", "fsclwk_id"),
        "week_dollars",
        F.sum("week_dollars").over(window).cast(TOTAL_TYPE).alias("four_week_dollars"),
    )


PRIOR_YEAR_WEEKLY_SALES_SQL = f"""
WITH d AS (
  SELECT pos_site_id, fscldt_id, SUM(sales_dollars) AS dollars
  FROM ({LINES_SQL}) l WHERE pos_site_id IS NOT NULL GROUP BY 1, 2),
c AS (SELECT fscldt_id, fsclwk_id, ly_fscldt_id FROM hier_clnd WHERE fsclwk_id IS NOT NULL),
parts AS (
  SELECT d.pos_site_id, c.fsclwk_id, d.dollars AS ty, CAST(NULL AS DECIMAL(38,2)) AS ly FROM c JOIN d ON d.fscldt_id = c.fscldt_id
  UNION ALL
  SELECT d.pos_site_id, c.fsclwk_id, NULL, d.dollars FROM c JOIN d ON d.fscldt_id = c.ly_fscldt_id)
SELECT pos_site_id, fsclwk_id, CAST(SUM(ty) AS DECIMAL(18,2)) AS ty_dollars, CAST(SUM(ly) AS DECIMAL(18,2)) AS ly_dollars
FROM parts GROUP BY 1, 2
"""


def prior_year_weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly sales dollars per site beside the same fiscal week last year, matched day by day.

    Lines are first summed per (site, day); each calendar row then takes its
    day's and its last-year day's sums.  The two sides are unioned and summed
    in one aggregate instead of a full outer join.
    """
    lines = _lines(spark, data_dir).filter(F.col("pos_site_id").isNotNull())
    days = lines.groupBy("pos_site_id", "fscldt_id").agg(F.sum("sales_dollars").alias("dollars"))
    cal = _calendar(spark, data_dir).filter(F.col("fsclwk_id").isNotNull()).select("fscldt_id", "fsclwk_id", "ly_fscldt_id")
    this_year = days.join(cal, "fscldt_id").select(
        "pos_site_id", "fsclwk_id", F.col("dollars").alias("ty"), F.lit(None).cast("decimal(30,2)").alias("ly")
    )
    last_year = days.join(cal, days["fscldt_id"] == cal["ly_fscldt_id"]).select(
        "pos_site_id", "fsclwk_id", F.lit(None).cast("decimal(30,2)").alias("ty"), F.col("dollars").alias("ly")
    )
    both = this_year.unionByName(last_year)
    out = both.groupBy("pos_site_id", "fsclwk_id").agg(exact_sum("ty", "ty_dollars"), exact_sum("ly", "ly_dollars"))
    return out.select(*_bigint("pos_site_id", "fsclwk_id"), "ty_dollars", "ly_dollars")


# ---------------------------------------------------------------------------
# Rankings and top-k.
# ---------------------------------------------------------------------------

TOP_SKUS_PER_WEEK_SQL = f"""
SELECT fsclwk_id, rank, sku_id, week_dollars FROM (
  SELECT fsclwk_id, sku_id, week_dollars,
         CAST(row_number() OVER (PARTITION BY fsclwk_id ORDER BY week_dollars DESC, sku_id) AS INT) AS rank
  FROM (SELECT fsclwk_id, sku_id, CAST(SUM(sales_dollars) AS DECIMAL(18,2)) AS week_dollars
        FROM ({QUALIFYING_SQL}) q GROUP BY 1, 2) w
  WHERE week_dollars IS NOT NULL) r
WHERE rank <= 10
"""


def top_skus_per_week(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` best-selling SKUs of each fiscal week by sales dollars (ties by SKU id)."""
    lines = _qualifying(spark, data_dir)
    weeks = lines.groupBy("fsclwk_id", "sku_id").agg(exact_sum("sales_dollars", "week_dollars"))
    ranked = weeks.filter(F.col("week_dollars").isNotNull()).withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("fsclwk_id").orderBy(F.col("week_dollars").desc(), F.col("sku_id").asc())),
    )
    return ranked.filter(F.col("rank") <= k).select(
        *_bigint("fsclwk_id"), F.col("rank").cast("int"), *_bigint("sku_id"), "week_dollars"
    )


RANK_SKUS_IN_DEPARTMENT_SQL = f"""
WITH s AS (
  SELECT q.fsclyr_id, p.dept_id, q.sku_id, CAST(SUM(q.sales_dollars) AS DECIMAL(18,2)) AS dollars
  FROM ({QUALIFYING_SQL}) q JOIN hier_prod p ON q.sku_id = p.sku_id
  WHERE p.dept_id IS NOT NULL GROUP BY 1, 2, 3)
SELECT fsclyr_id, dept_id, sku_id, dollars,
       CAST(rank() OVER (PARTITION BY fsclyr_id, dept_id ORDER BY dollars DESC) AS INT) AS rank,
       CAST(dollars AS DOUBLE) / CAST(SUM(dollars) OVER (PARTITION BY fsclyr_id, dept_id) AS DOUBLE) AS share
FROM s WHERE dollars IS NOT NULL
"""


def rank_skus_in_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every SKU ranked within its department and fiscal year by dollars, with its share."""
    lines = _qualifying(spark, data_dir, ("fsclwk_id", "fsclyr_id"))
    sums = sum_through_dimension(
        lines,
        read_table(spark, data_dir, "hier_prod"),
        "sku_id",
        "sku_id",
        ("dept_id",),
        ("fsclyr_id", "dept_id", "sku_id"),
        {"dollars": "sales_dollars"},
        how="inner",
    )
    sums = sums.filter(F.col("dept_id").isNotNull()).withColumn("dollars", F.col("dollars").cast(TOTAL_TYPE))
    sums = sums.filter(F.col("dollars").isNotNull())
    dept = Window.partitionBy("fsclyr_id", "dept_id")
    return sums.select(
        *_bigint("fsclyr_id", "dept_id", "sku_id"),
        "dollars",
        F.rank().over(dept.orderBy(F.col("dollars").desc())).cast("int").alias("rank"),
        F.try_divide(F.col("dollars").cast("double"), F.sum("dollars").over(dept).cast("double")).alias("share"),
    )


# ---------------------------------------------------------------------------
# Orders and baskets.
# ---------------------------------------------------------------------------

ORDER_TOTALS_SQL = f"""
SELECT order_id, count(*) AS n_lines, CAST(SUM(sales_units) AS DECIMAL(18,2)) AS total_units,
       CAST(SUM(sales_dollars) AS DECIMAL(18,2)) AS total_dollars,
       CAST(SUM(discount_dollars) AS DECIMAL(18,2)) AS total_discount
FROM ({LINES_SQL}) l GROUP BY 1
"""


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, units, dollars and discount per order."""
    return _lines(spark, data_dir).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        exact_sum("sales_units", "total_units"),
        exact_sum("sales_dollars", "total_dollars"),
        exact_sum("discount_dollars", "total_discount"),
    )


BASKET_SIZE_BY_SITE_WEEK_SQL = f"""
SELECT pos_site_id, fsclwk_id, count(DISTINCT order_id) AS n_orders, count(*) AS n_lines,
       CAST(SUM(sales_dollars) AS DECIMAL(18,2)) AS total_dollars,
       CAST(CAST(SUM(sales_dollars) AS DECIMAL(18,2)) AS DOUBLE) / count(DISTINCT order_id) AS avg_order_dollars
FROM ({QUALIFYING_SQL}) q GROUP BY 1, 2
"""


def basket_size_by_site_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, lines and average order value per site and fiscal week.

    Orders are counted exactly from one row per (site, week, order), built by
    a first aggregate that also carries the lines and dollars, so the hot
    order ids never reach a single task as raw lines.
    """
    lines = _qualifying(spark, data_dir)
    per_order = lines.groupBy("pos_site_id", "fsclwk_id", "order_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("sales_dollars").alias("dollars")
    )
    out = per_order.groupBy("pos_site_id", "fsclwk_id").agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum("n").alias("n_lines"), exact_sum("dollars", "total_dollars")
    )
    return out.select(
        *_bigint("pos_site_id", "fsclwk_id"),
        "n_orders",
        F.col("n_lines").cast("bigint"),
        "total_dollars",
        (F.col("total_dollars").cast("double") / F.col("n_orders")).alias("avg_order_dollars"),
    )


def _dated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged lines with their calendar week; unmatched lines and NULL weeks drop (no other filter)."""
    dated = with_calendar(_lines(spark, data_dir), _calendar(spark, data_dir))
    return dated.filter(F.col("fsclwk_id").isNotNull())


DISTINCT_ORDERS_PER_WEEK_SQL = f"""
SELECT c.fsclwk_id, count(DISTINCT l.order_id) AS n_orders
FROM ({LINES_SQL}) l JOIN hier_clnd c ON l.fscldt_id = c.fscldt_id
WHERE c.fsclwk_id IS NOT NULL GROUP BY 1
"""


def distinct_orders_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct orders per fiscal week."""
    out = _dated_lines(spark, data_dir).groupBy("fsclwk_id").agg(F.countDistinct("order_id").alias("n_orders"))
    return out.select(*_bigint("fsclwk_id"), "n_orders")


def approx_distinct_orders_per_week(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct orders per fiscal week from mergeable HyperLogLog++ sketches.

    Each task keeps one small sketch per week, so the cost does not grow with
    the number of orders per week; ``rsd`` 0.01 keeps estimates well inside 5%.
    """
    out = _dated_lines(spark, data_dir).groupBy("fsclwk_id").agg(
        F.approx_count_distinct("order_id", rsd).cast("double").alias("approx_orders")
    )
    return out.select(*_bigint("fsclwk_id"), "approx_orders")


def approx_order_value_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of order value per fiscal week.

    Order values are exact sums per (week, order); the quantiles come from
    mergeable percentile sketches with rank error 1/``accuracy``.
    """
    lines = _dated_lines(spark, data_dir).filter(F.col("sales_dollars").isNotNull())
    orders = lines.groupBy("fsclwk_id", "order_id").agg(F.sum("sales_dollars").alias("value"))
    q = orders.groupBy("fsclwk_id").agg(F.percentile_approx("value", [0.5, 0.9], accuracy).alias("q"))
    return q.select(*_bigint("fsclwk_id"), F.col("q")[0].cast("double").alias("p50"), F.col("q")[1].cast("double").alias("p90"))


# ---------------------------------------------------------------------------
# Margin and discount.
# ---------------------------------------------------------------------------

WEEKLY_MARGIN_SQL = f"""
WITH q AS ({QUALIFYING_SQL}),
c AS (SELECT fscldt_id, sku_id, average_unit_landedcost FROM fact_averagecosts WHERE average_unit_landedcost IS NOT NULL),
j AS (SELECT q.*, c.average_unit_landedcost AS cost,
             (c.average_unit_landedcost IS NOT NULL AND q.sales_units IS NOT NULL AND q.sales_dollars IS NOT NULL) AS costed
      FROM q LEFT JOIN c ON q.fscldt_id = c.fscldt_id AND q.sku_id = c.sku_id)
SELECT fsclwk_id, sku_id, CAST(SUM(sales_dollars) AS DECIMAL(18,2)) AS sales_dollars,
       count(*) FILTER (WHERE costed) AS costed_lines, count(*) FILTER (WHERE NOT costed) AS uncosted_lines,
       CAST(round(SUM(sales_units * cost) FILTER (WHERE costed), 2) AS DECIMAL(18,2)) AS cost_dollars,
       CAST(round(SUM(sales_dollars - sales_units * cost) FILTER (WHERE costed), 2) AS DECIMAL(18,2)) AS margin_dollars
FROM j GROUP BY 1, 2
"""


def weekly_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly gross margin per SKU: sales dollars less units at the day's average landed cost.

    Costs join on (day, SKU).  The cost table is broadcast only after a size
    check; otherwise a sort-merge join on both keys spreads even the busiest
    SKU over its many days.
    """
    lines = _qualifying(spark, data_dir)
    costs = read_table(spark, data_dir, "fact_averagecosts").select(
        "fscldt_id", "sku_id", F.col("average_unit_landedcost").alias("cost")
    ).filter(F.col("cost").isNotNull() & F.col("fscldt_id").isNotNull() & F.col("sku_id").isNotNull())
    joined = lines.join(costs, ["fscldt_id", "sku_id"], "left")
    costed = F.col("cost").isNotNull() & F.col("sales_units").isNotNull() & F.col("sales_dollars").isNotNull()
    line_cost = F.col("sales_units") * F.col("cost")
    out = joined.groupBy("fsclwk_id", "sku_id").agg(
        exact_sum("sales_dollars", "sales_dollars"),
        F.count(F.when(costed, 1)).alias("costed_lines"),
        F.count(F.when(~costed, 1)).alias("uncosted_lines"),
        F.round(F.sum(F.when(costed, line_cost)), 2).cast(TOTAL_TYPE).alias("cost_dollars"),
        F.round(F.sum(F.when(costed, F.col("sales_dollars") - line_cost)), 2).cast(TOTAL_TYPE).alias("margin_dollars"),
    )
    return out.select(*_bigint("fsclwk_id", "sku_id"), "sales_dollars", "costed_lines", "uncosted_lines", "cost_dollars", "margin_dollars")


WEEKLY_STANDARD_COST_MARGIN_SQL = f"""
WITH q AS ({QUALIFYING_SQL}),
c AS (SELECT fscldt_id, sku_id, average_unit_standardcost AS std, average_unit_landedcost AS landed FROM fact_averagecosts
      WHERE average_unit_standardcost IS NOT NULL AND average_unit_landedcost IS NOT NULL),
j AS (SELECT q.*, c.std, c.landed,
             (c.std IS NOT NULL AND q.sales_units IS NOT NULL AND q.sales_dollars IS NOT NULL) AS costed
      FROM q LEFT JOIN c ON q.fscldt_id = c.fscldt_id AND q.sku_id = c.sku_id)
SELECT fsclwk_id, sku_id, count(*) FILTER (WHERE costed) AS costed_lines,
       CAST(round(SUM(sales_dollars - sales_units * std) FILTER (WHERE costed), 2) AS DECIMAL(18,2)) AS standard_margin_dollars,
       CAST(round(SUM(sales_dollars - sales_units * landed) FILTER (WHERE costed), 2) AS DECIMAL(18,2)) AS landed_margin_dollars,
       CAST(round(SUM(sales_units * (landed - std)) FILTER (WHERE costed), 2) AS DECIMAL(18,2)) AS landing_cost_dollars
FROM j GROUP BY 1, 2
"""


def weekly_standard_cost_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly margin per SKU at standard and at landed unit cost, and what landing adds.

    Lines count where the day's standard and landed costs are both known and
    units and dollars are present; sums are exact, then rounded half up to cents.
    """
    lines = _qualifying(spark, data_dir)
    costs = read_table(spark, data_dir, "fact_averagecosts").select(
        "fscldt_id", "sku_id", F.col("average_unit_standardcost").alias("std"), F.col("average_unit_landedcost").alias("landed")
    ).filter(all_not_null(("fscldt_id", "sku_id", "std", "landed")))
    joined = lines.join(costs, ["fscldt_id", "sku_id"], "left")
    costed = F.col("std").isNotNull() & F.col("sales_units").isNotNull() & F.col("sales_dollars").isNotNull()

    def cents(expr: Column) -> Column:
        return F.round(F.sum(F.when(costed, expr)), 2).cast(TOTAL_TYPE)

    units, dollars = F.col("sales_units"), F.col("sales_dollars")
    out = joined.groupBy("fsclwk_id", "sku_id").agg(
        F.count(F.when(costed, 1)).alias("costed_lines"),
        cents(dollars - units * F.col("std")).alias("standard_margin_dollars"),
        cents(dollars - units * F.col("landed")).alias("landed_margin_dollars"),
        cents(units * (F.col("landed") - F.col("std"))).alias("landing_cost_dollars"),
    )
    return out.select(*_bigint("fsclwk_id", "sku_id"), "costed_lines", "standard_margin_dollars", "landed_margin_dollars", "landing_cost_dollars")


MISSING_COST_DAYS_SQL = f"""
SELECT fscldt_id, sku_id, count(*) AS n_lines
FROM ({LINES_SQL}) l
WHERE fscldt_id IS NOT NULL AND sku_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM fact_averagecosts c WHERE c.fscldt_id = l.fscldt_id AND c.sku_id = l.sku_id
                  AND c.average_unit_landedcost IS NOT NULL)
GROUP BY 1, 2
"""


def missing_cost_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business day and SKU pairs with sales but no usable average cost.

    Lines are counted per (day, SKU) first, so the anti join sees one row per
    pair instead of one per line.
    """
    lines = _lines(spark, data_dir).filter(all_not_null(("fscldt_id", "sku_id")))
    pairs = lines.groupBy("fscldt_id", "sku_id").agg(F.count(F.lit(1)).alias("n_lines"))
    usable = read_table(spark, data_dir, "fact_averagecosts").filter(F.col("average_unit_landedcost").isNotNull())
    out = pairs.join(usable.select("fscldt_id", "sku_id"), ["fscldt_id", "sku_id"], "left_anti")
    return out.select(*_bigint("fscldt_id", "sku_id"), "n_lines")


DISCOUNT_RATE_BY_CHANNEL_WEEK_SQL = f"""
SELECT s.chnl_id, q.fsclwk_id, CAST(SUM(q.sales_dollars) AS DECIMAL(18,2)) AS sales_dollars,
       CAST(SUM(q.discount_dollars) AS DECIMAL(18,2)) AS discount_dollars,
       CASE WHEN SUM(q.sales_dollars) IS NULL OR SUM(q.discount_dollars) IS NULL OR SUM(q.sales_dollars) = 0 THEN NULL
            ELSE CAST(CAST(SUM(q.discount_dollars) AS DECIMAL(18,2)) AS DOUBLE) / CAST(CAST(SUM(q.sales_dollars) AS DECIMAL(18,2)) AS DOUBLE) END AS discount_rate
FROM ({QUALIFYING_SQL}) q LEFT JOIN hier_possite s ON q.pos_site_id = s.site_id
GROUP BY 1, 2
"""


def discount_rate_by_channel_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of sales dollars given as discount, per channel and fiscal week."""
    lines = _qualifying(spark, data_dir)
    sums = sum_through_dimension(
        lines,
        read_table(spark, data_dir, "hier_possite"),
        "pos_site_id",
        "site_id",
        ("chnl_id",),
        ("chnl_id", "fsclwk_id"),
        {"sales_dollars": "sales_dollars", "discount_dollars": "discount_dollars"},
    )
    sales = F.col("sales_dollars").cast(TOTAL_TYPE)
    discount = F.col("discount_dollars").cast(TOTAL_TYPE)
    rate = F.when(sales.isNotNull() & discount.isNotNull() & (sales != 0), discount.cast("double") / sales.cast("double"))
    return sums.select(*_bigint("chnl_id", "fsclwk_id"), sales.alias("sales_dollars"), discount.alias("discount_dollars"), rate.alias("discount_rate"))


# ---------------------------------------------------------------------------
# Returns.
# ---------------------------------------------------------------------------


def _return_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(all_not_null(("original_order_id", "original_line_id")))


RETURN_LINES_TO_ORIGINAL_SQL = f"""
SELECT r.order_id, r.line_id, r.original_order_id, r.original_line_id,
       r.sales_units AS return_units, r.sales_dollars AS return_dollars,
       o.sales_units AS original_units, o.sales_dollars AS original_dollars,
       CAST(date_diff('day', try_strptime(CAST(o.fscldt_id AS VARCHAR), '%Y%m%d')::DATE,
                              try_strptime(CAST(r.fscldt_id AS VARCHAR), '%Y%m%d')::DATE) AS INT) AS days_between
FROM ({LINES_SQL}) r JOIN ({LINES_SQL}) o
  ON o.order_id = r.original_order_id AND o.line_id = r.original_line_id
"""


def return_lines_to_original(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each return line beside the sale line it names, with both amounts and the days between."""
    lines = _lines(spark, data_dir)
    returns = _return_lines(lines).select(
        "order_id", "line_id", "original_order_id", "original_line_id",
        F.col("sales_units").alias("return_units"), F.col("sales_dollars").alias("return_dollars"),
        F.col("fscldt_id").alias("return_day"),
    )
    originals = lines.select(
        F.col("order_id").alias("o_order_id"), F.col("line_id").alias("o_line_id"),
        F.col("sales_units").alias("original_units"), F.col("sales_dollars").alias("original_dollars"),
        F.col("fscldt_id").alias("original_day"),
    )
    joined = returns.join(
        originals,
        (returns["original_order_id"] == originals["o_order_id"]) & (returns["original_line_id"] == originals["o_line_id"]),
    )
    days = F.datediff(day_key_to_date("return_day"), day_key_to_date("original_day")).cast("int")
    return joined.select(
        "order_id", "line_id", "original_order_id", "original_line_id",
        "return_units", "return_dollars", "original_units", "original_dollars", days.alias("days_between"),
    )


ORPHAN_RETURNS_SQL = f"""
SELECT r.order_id, r.line_id, r.original_order_id, r.original_line_id, r.sales_dollars
FROM ({LINES_SQL}) r
WHERE r.original_order_id IS NOT NULL AND r.original_line_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ({LINES_SQL}) o WHERE o.order_id = r.original_order_id AND o.line_id = r.original_line_id)
"""


def orphan_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines whose named original sale line is not staged."""
    lines = _lines(spark, data_dir)
    keys = lines.select(F.col("order_id").alias("original_order_id"), F.col("line_id").alias("original_line_id")).distinct()
    out = _return_lines(lines).join(keys, ["original_order_id", "original_line_id"], "left_anti")
    return out.select("order_id", "line_id", "original_order_id", "original_line_id", "sales_dollars")


RETURN_RATE_BY_SKU_SQL = f"""
SELECT sku_id,
       CAST(coalesce(SUM(sales_units) FILTER (WHERE sales_units > 0), 0) AS DECIMAL(18,2)) AS sold_units,
       CAST(coalesce(SUM(-sales_units) FILTER (WHERE sales_units < 0), 0) AS DECIMAL(18,2)) AS returned_units,
       CASE WHEN coalesce(SUM(sales_units) FILTER (WHERE sales_units > 0), 0) = 0 THEN NULL
            ELSE CAST(coalesce(SUM(-sales_units) FILTER (WHERE sales_units < 0), 0) AS DOUBLE)
                 / CAST(SUM(sales_units) FILTER (WHERE sales_units > 0) AS DOUBLE) END AS return_rate
FROM ({LINES_SQL}) l WHERE sku_id IS NOT NULL AND sales_units IS NOT NULL GROUP BY 1
"""


def return_rate_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold, units returned and the return rate per SKU."""
    lines = _lines(spark, data_dir).filter(all_not_null(("sku_id", "sales_units")))
    zero = F.lit(0).cast(TOTAL_TYPE)
    out = lines.groupBy("sku_id").agg(
        F.coalesce(F.sum(F.when(F.col("sales_units") > 0, F.col("sales_units"))).cast(TOTAL_TYPE), zero).alias("sold_units"),
        F.coalesce(F.sum(F.when(F.col("sales_units") < 0, -F.col("sales_units"))).cast(TOTAL_TYPE), zero).alias("returned_units"),
    )
    rate = F.when(F.col("sold_units") != 0, F.col("returned_units").cast("double") / F.col("sold_units").cast("double"))
    return out.select(*_bigint("sku_id"), "sold_units", "returned_units", rate.alias("return_rate"))


# ---------------------------------------------------------------------------
# Referential and calendar checks.
# ---------------------------------------------------------------------------

ORPHAN_FACT_DATES_SQL = f"""
SELECT fscldt_id, count(*) AS n_lines, CAST(SUM(sales_dollars) AS DECIMAL(18,2)) AS total_sales_dollars
FROM ({LINES_SQL}) l
WHERE NOT EXISTS (SELECT 1 FROM hier_clnd c WHERE c.fscldt_id = l.fscldt_id)
GROUP BY 1
"""


def orphan_fact_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business days on staged lines that the calendar lacks (NULL day included)."""
    per_day = _lines(spark, data_dir).groupBy("fscldt_id").agg(
        F.count(F.lit(1)).alias("n_lines"), exact_sum("sales_dollars", "total_sales_dollars")
    )
    days = _calendar(spark, data_dir).select("fscldt_id").filter(F.col("fscldt_id").isNotNull()).distinct()
    out = per_day.join(days, "fscldt_id", "left_anti")
    return out.select(*_bigint("fscldt_id"), "n_lines", "total_sales_dollars")


UNMATCHED_DIMENSION_IDS_SQL = f"""
SELECT 'sku' AS dimension, sku_id AS id, count(*) AS n_lines FROM ({LINES_SQL}) l
WHERE sku_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM hier_prod p WHERE p.sku_id = l.sku_id) GROUP BY 2
UNION ALL
SELECT 'site', pos_site_id, count(*) FROM ({LINES_SQL}) l
WHERE pos_site_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM hier_possite s WHERE s.site_id = l.pos_site_id) GROUP BY 2
UNION ALL
SELECT 'price_substate', price_substate_id, count(*) FROM ({LINES_SQL}) l
WHERE price_substate_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM hier_pricestate ps WHERE TRY_CAST(trim(ps.substate_id) AS BIGINT) = l.price_substate_id)
GROUP BY 2
"""


def unmatched_dimension_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKU, site and price-substate ids on staged lines that have no dimension row.

    One scan counts lines per id for all three dimensions (an exploded
    (dimension, id) pair per line, combined map-side); each count then meets
    its dimension's keys in an anti join.
    """
    lines = _lines(spark, data_dir)
    pairs = F.array(
        F.struct(F.lit("sku").alias("dimension"), F.col("sku_id").cast("bigint").alias("id")),
        F.struct(F.lit("site").alias("dimension"), F.col("pos_site_id").cast("bigint").alias("id")),
        F.struct(F.lit("price_substate").alias("dimension"), F.col("price_substate_id").cast("bigint").alias("id")),
    )
    counts = (
        lines.select(F.explode(pairs).alias("p"))
        .select("p.dimension", "p.id")
        .filter(F.col("id").isNotNull())
        .groupBy("dimension", "id")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )
    known = (
        read_table(spark, data_dir, "hier_prod").select(F.lit("sku").alias("dimension"), F.col("sku_id").cast("bigint").alias("id"))
        .unionByName(read_table(spark, data_dir, "hier_possite").select(F.lit("site").alias("dimension"), F.col("site_id").cast("bigint").alias("id")))
        .unionByName(
            read_table(spark, data_dir, "hier_pricestate").select(
                F.lit("price_substate").alias("dimension"), F.trim(F.col("substate_id")).try_cast("bigint").alias("id")
            )
        )
        .filter(F.col("id").isNotNull())
        .distinct()
    )
    return counts.join(known, ["dimension", "id"], "left_anti")


HIERARCHY_PAIRS = (
    ("hier_prod", "stylclr_id", "styl_id"),
    ("hier_prod", "styl_id", "subcat_id"),
    ("hier_prod", "subcat_id", "cat_id"),
    ("hier_prod", "cat_id", "dept_id"),
    ("hier_possite", "subchnl_id", "chnl_id"),
    ("hier_rtlloc", "dstr", "rgn"),
)

HIERARCHY_CONFLICTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{child}' AS child_column, CAST({child} AS BIGINT) AS child_id, "
    f"count(DISTINCT {parent}) AS n_parents FROM {t} WHERE {child} IS NOT NULL AND {parent} IS NOT NULL "
    f"GROUP BY {child} HAVING count(DISTINCT {parent}) > 1"
    for t, child, parent in HIERARCHY_PAIRS
)


def hierarchy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hierarchy members rolling up to more than one parent."""
    frames = []
    for table, child, parent in HIERARCHY_PAIRS:
        df = read_table(spark, data_dir, table).filter(all_not_null((child, parent)))
        conflicts = df.groupBy(child).agg(F.countDistinct(parent).alias("n_parents")).filter(F.col("n_parents") > 1)
        frames.append(
            conflicts.select(
                F.lit(table).alias("table_name"), F.lit(child).alias("child_column"),
                F.col(child).cast("bigint").alias("child_id"), "n_parents",
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


CALENDAR_GAPS_SQL = """
WITH d AS (SELECT date FROM hier_clnd WHERE date IS NOT NULL),
span AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM d)
SELECT date, 'missing' AS issue, CAST(0 AS BIGINT) AS n FROM span WHERE date NOT IN (SELECT date FROM d)
UNION ALL
SELECT date, 'repeated', count(*) FROM d GROUP BY date HAVING count(*) > 1
"""


def calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days missing from the fiscal calendar's date range, and days listed more than once."""
    dates = _calendar(spark, data_dir).select("date").filter(F.col("date").isNotNull())
    per_date = dates.groupBy("date").agg(F.count(F.lit(1)).alias("n"))
    # The span is bounded by the calendar's own first and last day.
    span = dates.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date")
    )
    missing = span.join(per_date, "date", "left_anti").select("date", F.lit("missing").alias("issue"), F.lit(0).cast("bigint").alias("n"))
    repeated = per_date.filter(F.col("n") > 1).select("date", F.lit("repeated").alias("issue"), "n")
    return missing.unionByName(repeated)


# ---------------------------------------------------------------------------
# What an incremental refresh changes.
# ---------------------------------------------------------------------------

# DuckDB SQL: groups whose totals differ between the aggregate before and after the batch.
REFRESH_CHANGE_REPORT_SQL = f"""
WITH old AS ({WEEKLY_SALES_SQL}), new AS ({WEEKLY_SALES_WITH_BATCH_SQL})
SELECT coalesce(n.pos_site_id, o.pos_site_id) AS pos_site_id, coalesce(n.sku_id, o.sku_id) AS sku_id,
       coalesce(n.fsclwk_id, o.fsclwk_id) AS fsclwk_id, coalesce(n.price_substate_id, o.price_substate_id) AS price_substate_id,
       coalesce(n.type, o.type) AS type,
       CASE WHEN o.type IS NULL THEN 'added' WHEN n.type IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.total_sales_dollars AS old_dollars, n.total_sales_dollars AS new_dollars
FROM old o FULL OUTER JOIN new n
  ON o.pos_site_id = n.pos_site_id AND o.sku_id = n.sku_id AND o.fsclwk_id = n.fsclwk_id
 AND o.price_substate_id = n.price_substate_id AND o.type = n.type
WHERE o.type IS NULL OR n.type IS NULL
   OR o.total_sales_units IS DISTINCT FROM n.total_sales_units
   OR o.total_sales_dollars IS DISTINCT FROM n.total_sales_dollars
   OR o.total_discount_dollars IS DISTINCT FROM n.total_discount_dollars
"""


def change_report(old: DataFrame, new: DataFrame) -> DataFrame:
    """Groups added, removed or changed between two weekly aggregates (NULL equals NULL)."""
    keys = list(WEEKLY_SALES_GRAIN)
    o = old.select(*keys, *[F.col(t).alias(f"o_{t}") for t in TOTALS], F.lit(True).alias("o_present"))
    n = new.select(*keys, *[F.col(t).alias(f"n_{t}") for t in TOTALS], F.lit(True).alias("n_present"))
    joined = o.join(n, keys, "full_outer")
    differs = F.lit(False)
    for t in TOTALS:
        differs = differs | ~F.col(f"o_{t}").eqNullSafe(F.col(f"n_{t}"))
    change = (
        F.when(F.col("o_present").isNull(), F.lit("added"))
        .when(F.col("n_present").isNull(), F.lit("removed"))
        .when(differs, F.lit("changed"))
    )
    out = joined.withColumn("change", change).filter(F.col("change").isNotNull())
    return out.select(
        *keys, "change", F.col("o_total_sales_dollars").alias("old_dollars"), F.col("n_total_sales_dollars").alias("new_dollars")
    )


def refresh_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate groups an incremental refresh with the batch adds, removes or changes.

    Only weeks the batch touches can change, so both aggregates are computed
    over those weeks' lines alone before the full outer join.
    """
    ensure_utc(spark)
    calendar = _calendar(spark, data_dir)
    fact = staged_lines(read_table(spark, data_dir, "fact_transactions"))
    batch = staged_lines(read_table(spark, data_dir, "transactions_batch"))
    weeks = affected_weeks(batch, calendar)
    old_lines = lines_in_weeks(fact, calendar, weeks)
    new_lines = old_lines.unionByName(lines_in_weeks(batch, calendar, weeks))
    return change_report(weekly_sales_of(old_lines, calendar), weekly_sales_of(new_lines, calendar))


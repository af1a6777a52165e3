"""Reports for planners: holidays, channel mix, unit costs, baskets and a unit forecast.

Each function taking ``(spark, data_dir)`` reads the Parquet tables in
``data_dir``.  Lines are summed or made distinct before they meet another
table, so windows and joins see at most one row per SKU or site and period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import day_key_to_date
from tillroll.operators.aggregates import MEASURE_SCALE, exact_sum, qualifying_lines, sum_by
from tillroll.operators.cleaning import all_not_null, staged_lines
from tillroll.plans.reports import LINES_SQL, QUALIFYING_SQL, TOTALS, TOTALS_SQL, calendar_week_index
from tillroll.session import ensure_utc, read_table

FORECAST_WEEKS = 4
# Weeks whose sales give a SKU's share of all units in the forecast.
SHARE_WEEKS = 8

# DuckDB SQL for sales on each holiday's days against the same weekday a week before and after.
SALES_BY_HOLIDAY_SQL = f"""
WITH days AS (SELECT fscldt_id, {TOTALS_SQL} FROM ({LINES_SQL}) l GROUP BY 1),
holidays AS (
  SELECT DISTINCT hldy_id, fscldt_id, CAST(try_strptime(CAST(fscldt_id AS VARCHAR), '%Y%m%d') AS DATE) AS day
  FROM hldy_clnd WHERE fscldt_id IS NOT NULL),
compared AS (
  SELECT h.hldy_id, h.fscldt_id, n.hldy_label, d.total_sales_units, d.total_sales_dollars, d.total_discount_dollars,
         b.total_sales_dollars AS before_dollars, a.total_sales_dollars AS after_dollars
  FROM holidays h
  LEFT JOIN hier_hldy n ON n.hldy_id = h.hldy_id
  LEFT JOIN days d ON d.fscldt_id = h.fscldt_id
  LEFT JOIN days b ON b.fscldt_id = CAST(strftime(h.day - 7, '%Y%m%d') AS BIGINT)
  LEFT JOIN days a ON a.fscldt_id = CAST(strftime(h.day + 7, '%Y%m%d') AS BIGINT))
SELECT *, CASE WHEN before_dollars + after_dollars <> 0
          THEN CAST(total_sales_dollars AS DOUBLE) / (CAST(before_dollars + after_dollars AS DOUBLE) / 2) END AS ratio
FROM compared
"""


def _day_key(day: Column) -> Column:
    return F.date_format(day, "yyyyMMdd").cast("bigint")


def sales_by_holiday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales totals on each holiday's days against the same weekday one week before and after."""
    ensure_utc(spark)
    days = sum_by(staged_lines(read_table(spark, data_dir, "fact_transactions")), ["fscldt_id"])
    holidays = read_table(spark, data_dir, "hldy_clnd").select("hldy_id", "fscldt_id").distinct()
    holidays = holidays.filter(F.col("fscldt_id").isNotNull())
    day = day_key_to_date("fscldt_id")
    # The three days of each holiday become rows, so the daily totals are joined once.
    compared = F.create_map(
        F.lit("on"), F.col("fscldt_id"),
        F.lit("before"), _day_key(F.date_sub(day, 7)),
        F.lit("after"), _day_key(F.date_add(day, 7)),
    )
    wanted = holidays.select("hldy_id", F.col("fscldt_id").alias("holiday"), F.explode(compared).alias("role", "fscldt_id"))
    found = wanted.join(days, "fscldt_id", "left")

    def of(role: str, total: str, name: str) -> Column:
        return F.max(F.when(F.col("role") == role, F.col(total))).alias(name)

    out = found.groupBy("hldy_id", "holiday").agg(
        *[of("on", t, t) for t in TOTALS],
        of("before", "total_sales_dollars", "before_dollars"),
        of("after", "total_sales_dollars", "after_dollars"),
    )
    mean = (F.col("before_dollars") + F.col("after_dollars")).cast("double") / 2
    labels = read_table(spark, data_dir, "hier_hldy").select("hldy_id", "hldy_label")
    return out.join(labels, "hldy_id", "left").select(
        "hldy_id",
        F.col("holiday").alias("fscldt_id"),
        "hldy_label",
        *TOTALS,
        "before_dollars",
        "after_dollars",
        F.try_divide(F.col("total_sales_dollars").cast("double"), mean).alias("ratio"),
    )


# DuckDB SQL for each site's share of its channel per fiscal month and the change from the month before.
SITE_CHANNEL_MIX_SHIFT_SQL = f"""
WITH months AS (
  SELECT fsclmth_id, lag(fsclmth_id) OVER (ORDER BY fsclmth_id) AS month_before
  FROM (SELECT DISTINCT fsclmth_id FROM hier_clnd WHERE fsclmth_id IS NOT NULL)),
sites AS (
  SELECT q.fsclmth_id, q.pos_site_id, p.chnl_id, CAST(SUM(q.sales_dollars) AS DECIMAL(18,2)) AS site_dollars
  FROM ({QUALIFYING_SQL}) q LEFT JOIN hier_possite p ON p.site_id = q.pos_site_id
  WHERE q.fsclmth_id IS NOT NULL GROUP BY 1, 2, 3),
channels AS (
  SELECT *, CAST(SUM(site_dollars) OVER (PARTITION BY fsclmth_id, chnl_id) AS DECIMAL(18,2)) AS channel_dollars FROM sites),
shares AS (
  SELECT *, CASE WHEN channel_dollars <> 0 THEN CAST(site_dollars AS DOUBLE) / CAST(channel_dollars AS DOUBLE) END AS share
  FROM channels)
SELECT s.*, s.share - b.share AS share_change
FROM shares s JOIN months m USING (fsclmth_id)
LEFT JOIN shares b ON b.pos_site_id = s.pos_site_id AND b.fsclmth_id = m.month_before
"""


def site_channel_mix_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's share of its channel's dollars per fiscal month, and the change from the month before."""
    ensure_utc(spark)
    calendar = read_table(spark, data_dir, "hier_clnd")
    lines = qualifying_lines(staged_lines(read_table(spark, data_dir, "fact_transactions")), calendar, ("fsclmth_id",))
    sites = lines.filter(F.col("fsclmth_id").isNotNull()).groupBy("fsclmth_id", "pos_site_id")
    sites = sites.agg(exact_sum("sales_dollars", "site_dollars", scale=MEASURE_SCALE))
    channels = read_table(spark, data_dir, "hier_possite").select(F.col("site_id").alias("pos_site_id"), "chnl_id")
    months = calendar.select("fsclmth_id").filter(F.col("fsclmth_id").isNotNull()).distinct()
    months = months.withColumn("month_before", F.lag("fsclmth_id").over(Window.orderBy("fsclmth_id")))
    channel = Window.partitionBy("fsclmth_id", "chnl_id")
    shares = (
        sites.join(channels, "pos_site_id", "left")
        .join(months, "fsclmth_id")
        .withColumn("channel_dollars", F.sum("site_dollars").over(channel).cast("decimal(18,2)"))
        .withColumn("share", F.try_divide(F.col("site_dollars").cast("double"), F.col("channel_dollars").cast("double")))
    )
    site = Window.partitionBy("pos_site_id").orderBy("fsclmth_id")
    follows = F.lag("fsclmth_id").over(site) == F.col("month_before")
    change = F.when(follows, F.col("share") - F.lag("share").over(site))
    return shares.select(
        "fsclmth_id", "pos_site_id", "chnl_id", "site_dollars", "channel_dollars", "share", change.alias("share_change")
    )


# DuckDB SQL for the last known landed cost of each SKU on each day it was sold.
LAST_KNOWN_COSTS_SQL = f"""
WITH sold AS (SELECT DISTINCT fscldt_id, sku_id FROM ({LINES_SQL}) l WHERE fscldt_id IS NOT NULL AND sku_id IS NOT NULL),
costs AS (
  SELECT fscldt_id, sku_id, average_unit_landedcost FROM fact_averagecosts WHERE average_unit_landedcost IS NOT NULL)
SELECT s.fscldt_id, s.sku_id, c.average_unit_landedcost, c.fscldt_id AS cost_fscldt_id
FROM sold s ASOF LEFT JOIN costs c ON c.sku_id = s.sku_id AND c.fscldt_id <= s.fscldt_id
"""


def carry_costs_forward(days: DataFrame, costs: DataFrame) -> DataFrame:
    """Last known landed unit cost of each SKU on each of its ``days``; NULL before its first cost.

    ``days`` holds different (fscldt_id, sku_id).  They share one time line per
    SKU with the days of ``costs``, at most one row a day, along which the
    latest cost is carried forward.
    """
    key = ["fscldt_id", "sku_id"]
    costs = costs.filter(F.col("average_unit_landedcost").isNotNull())
    cost = F.struct("average_unit_landedcost", F.col("fscldt_id").alias("cost_fscldt_id"))
    line = days.select(*key, F.lit(True).alias("wanted")).unionByName(costs.select(*key, cost.alias("cost")), allowMissingColumns=True)
    line = line.groupBy(*key).agg(F.max("wanted").alias("wanted"), F.max("cost").alias("cost"))
    so_far = Window.partitionBy("sku_id").orderBy("fscldt_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = line.withColumn("cost", F.last("cost", ignorenulls=True).over(so_far))
    return known.filter("wanted").select(*key, "cost.average_unit_landedcost", "cost.cost_fscldt_id")


def last_known_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last known landed unit cost of each SKU on each day it was sold; NULL before its first cost."""
    key = ["fscldt_id", "sku_id"]
    sold = staged_lines(read_table(spark, data_dir, "fact_transactions")).select(*key).filter(all_not_null(key)).distinct()
    return carry_costs_forward(sold, read_table(spark, data_dir, "fact_averagecosts"))


# DuckDB SQL for pairs of SKUs in the same order, with the lift over chance.
SKUS_BOUGHT_TOGETHER_SQL = f"""
WITH baskets AS (SELECT DISTINCT order_id, sku_id FROM ({LINES_SQL}) l WHERE sku_id IS NOT NULL AND sales_units > 0),
skus AS (SELECT sku_id, count(*) AS n FROM baskets GROUP BY 1),
pairs AS (
  SELECT a.sku_id AS sku_a, b.sku_id AS sku_b, count(*) AS orders_together
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.sku_id < b.sku_id GROUP BY 1, 2)
SELECT sku_a, sku_b, orders_together, a.n AS orders_a, b.n AS orders_b,
       CAST(orders_together AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM baskets) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN skus a ON a.sku_id = sku_a JOIN skus b ON b.sku_id = sku_b
"""


def skus_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of SKUs sold in the same order, with how much more often than chance (lift)."""
    lines = staged_lines(read_table(spark, data_dir, "fact_transactions"))
    baskets = lines.filter(F.col("sku_id").isNotNull() & (F.col("sales_units") > 0)).select("order_id", "sku_id").distinct()
    first = baskets.select("order_id", F.col("sku_id").alias("sku_a"))
    second = baskets.select("order_id", F.col("sku_id").alias("sku_b"))
    pairs = first.join(second, "order_id").filter(F.col("sku_a") < F.col("sku_b"))
    pairs = pairs.groupBy("sku_a", "sku_b").agg(F.count(F.lit(1)).alias("orders_together"))
    skus = baskets.groupBy("sku_id").agg(F.count(F.lit(1)).alias("n"))
    n_orders = baskets.select("order_id").distinct().agg(F.count(F.lit(1))).scalar()
    out = pairs.join(skus.select(F.col("sku_id").alias("sku_a"), F.col("n").alias("orders_a")), "sku_a")
    out = out.join(skus.select(F.col("sku_id").alias("sku_b"), F.col("n").alias("orders_b")), "sku_b")
    by_chance = F.col("orders_a").cast("double") * F.col("orders_b")
    lift = F.col("orders_together").cast("double") * n_orders / by_chance
    return out.select("sku_a", "sku_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def unit_forecast(weekly_units: DataFrame, weeks: DataFrame) -> DataFrame:
    """Units per SKU for the next weeks, and for the last weeks sold as a check.

    ``weekly_units`` holds (sku_id, week_index, units); ``weeks`` numbers the
    weeks (fsclwk_id, week_index).  A SKU's forecast is its share of all units
    in the last ``SHARE_WEEKS`` weeks times all units of the latest week: the
    share is steady, the level follows the season.  The check weeks are
    forecast from the weeks before them only.
    """
    latest = weekly_units.agg(F.max("week_index")).scalar()
    dated = weekly_units.withColumn("weeks_ago", latest - F.col("week_index"))

    def recent(start: int, length: int) -> Column:
        units = F.sum(F.when(F.col("weeks_ago").between(start, start + length - 1), F.col("units")))
        return F.coalesce(units, F.lit(0)).cast("double")

    def level(start: int) -> Column:
        return F.coalesce(dated.agg(F.try_divide(recent(start, 1), recent(start, SHARE_WEEKS))).scalar(), F.lit(0.0))

    skus = dated.groupBy("sku_id").agg(
        F.max("weeks_ago").alias("first_sold"),
        recent(FORECAST_WEEKS, SHARE_WEEKS).alias("check_units"),
        recent(0, SHARE_WEEKS).alias("future_units"),
    )
    skus = skus.filter(F.col("first_sold") >= FORECAST_WEEKS).withColumns(
        {"check": F.col("check_units") * level(FORECAST_WEEKS), "future": F.col("future_units") * level(0), "latest": latest}
    )
    horizon = F.sequence(F.col("latest") - FORECAST_WEEKS + 1, F.col("latest") + FORECAST_WEEKS)
    rows = skus.withColumn("week_index", F.explode(horizon)).join(weeks, "week_index")
    rows = rows.join(weekly_units, ["sku_id", "week_index"], "left")
    is_future = F.col("week_index") > F.col("latest")
    actual = F.when(~is_future, F.coalesce("units", F.lit(0))).cast("decimal(18,2)")
    forecast = F.greatest(F.when(is_future, F.col("future")).otherwise(F.col("check")), F.lit(0.0))
    return rows.select("sku_id", "fsclwk_id", actual.alias("actual_units"), forecast.alias("forecast_units"))


def forecast_sku_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each SKU's units for the next four fiscal weeks, and for the last four sold as a check."""
    ensure_utc(spark)
    calendar = read_table(spark, data_dir, "hier_clnd")
    lines = qualifying_lines(staged_lines(read_table(spark, data_dir, "fact_transactions")), calendar)
    weeks = calendar_week_index(calendar)
    units = lines.groupBy("sku_id", "fsclwk_id").agg(exact_sum("sales_units", "units", scale=MEASURE_SCALE))
    return unit_forecast(units.join(weeks, "fsclwk_id").select("sku_id", "week_index", "units"), weeks)

"""Stock reports: value at week ends, periods without stock and a plan to refill stores.

Stock is a level at the end of a day, so it is read at one day and never summed
over days.  A pair is one SKU at one location.  Rows meet by pair once; the
daily sums and windows after that need no further shuffle, and a pair has at
most one row a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.aggregates import MEASURE_SCALE, TOTAL_TYPE, exact_sum
from tillroll.operators.cleaning import all_not_null, staged_lines
from tillroll.operators.joins import met_by
from tillroll.plans.planning import carry_costs_forward
from tillroll.plans.reports import LINES_SQL
from tillroll.session import read_table

PAIR = ["loc", "sku_id"]
# Bucket of the inventory statuses whose units can be sold.
SELLABLE = "AVL"
# Location types.
STORE, DISTRIBUTION_CENTRE = 1, 2
# The replenishment plan is made at the end of PLAN_DAY, from the sales of the four weeks up to it.
PLAN_DAY, FIRST_SALES_DAY = 20250201, 20250105

# DuckDB SQL for the value of the stock at the end of each fiscal week.
WEEKLY_STOCK_VALUE_SQL = """
WITH stock AS (SELECT DISTINCT * FROM fact_inventory),
weeks AS (SELECT DISTINCT fscldt_id, fsclwk_id FROM hier_clnd WHERE fsclwk_id IS NOT NULL),
ends AS (SELECT loc, fsclwk_id, max(fscldt_id) AS fscldt_id FROM stock JOIN weeks USING (fscldt_id) GROUP BY 1, 2),
costs AS (SELECT fscldt_id, sku_id, average_unit_landedcost AS cost FROM fact_averagecosts WHERE average_unit_landedcost IS NOT NULL),
held AS (
  SELECT e.fsclwk_id, l.loctype, i.bckt_id, i.ownrshp_id, s.sku_id, s.fscldt_id, s.onhand_units
  FROM stock s JOIN ends e ON e.loc = s.loc AND e.fscldt_id = s.fscldt_id
  LEFT JOIN hier_invloc l ON l.loc = s.loc LEFT JOIN hier_invstatus i ON i.code_id = s.code_id)
SELECT fsclwk_id, loctype, bckt_id, ownrshp_id, CAST(sum(onhand_units) AS DECIMAL(18,2)) AS units,
       CAST(round(sum(CAST(onhand_units * cost AS DECIMAL(38,6))), 2) AS DECIMAL(18,2)) AS stock_dollars,
       CAST(coalesce(sum(onhand_units) FILTER (WHERE cost IS NULL), 0) AS DECIMAL(18,2)) AS uncosted_units
FROM held h ASOF LEFT JOIN costs c ON c.sku_id = h.sku_id AND c.fscldt_id <= h.fscldt_id
GROUP BY 1, 2, 3, 4
"""

# DuckDB SQL for the sellable stock of each pair on each day on which it is known.
STOCK_BY_DAY_SQL = f"""
SELECT loc, sku_id, fscldt_id, coalesce(sum(onhand_units) FILTER (WHERE sellable), 0) AS stock
FROM (SELECT *, code_id IS NOT NULL AND code_id IN (SELECT code_id FROM hier_invstatus WHERE bckt_id = '{SELLABLE}') AS sellable
      FROM (SELECT DISTINCT * FROM fact_inventory))
GROUP BY 1, 2, 3 HAVING count(*) FILTER (WHERE sellable AND onhand_units IS NULL) = 0
"""

# DuckDB SQL for the periods in which a store had nothing to sell of a SKU.
STOCKOUT_SPELLS_SQL = f"""
WITH sales AS (
  SELECT pos_site_id AS loc, sku_id, fscldt_id, sum(sales_units) AS sold FROM ({LINES_SQL}) l GROUP BY 1, 2, 3),
days AS (
  SELECT d.*, coalesce(s.sold, 0) AS sold,
         count(*) FILTER (WHERE stock > 0) OVER (PARTITION BY d.loc, d.sku_id ORDER BY d.fscldt_id) AS spell
  FROM ({STOCK_BY_DAY_SQL}) d LEFT JOIN sales s ON s.loc = d.loc AND s.sku_id = d.sku_id AND s.fscldt_id = d.fscldt_id
  WHERE d.loc IN (SELECT loc FROM hier_invloc WHERE loctype = {STORE})),
rates AS (SELECT loc, sku_id, greatest(CAST(sum(sold) AS DOUBLE) / count(*), 0) AS rate FROM days WHERE stock > 0 GROUP BY 1, 2)
SELECT loc, sku_id, min(fscldt_id) AS first_day, max(fscldt_id) AS last_day, count(*) AS days_out,
       count(*) * coalesce(any_value(rate), 0) AS lost_units
FROM days LEFT JOIN rates USING (loc, sku_id) WHERE stock <= 0 GROUP BY loc, sku_id, spell
"""

# DuckDB SQL for what every store needs and gets of each SKU.
REPLENISHMENT_PLAN_SQL = f"""
WITH latest AS (
  SELECT loc, sku_id, greatest(arg_max(stock, fscldt_id), 0) AS available
  FROM ({STOCK_BY_DAY_SQL}) d WHERE fscldt_id <= {PLAN_DAY} GROUP BY 1, 2),
sales AS (
  SELECT pos_site_id AS loc, sku_id, sum(sales_units) AS sold FROM ({LINES_SQL}) l
  WHERE fscldt_id BETWEEN {FIRST_SALES_DAY} AND {PLAN_DAY} GROUP BY 1, 2),
needs AS (
  SELECT loc, sku_id, available, greatest(coalesce(sold, 0), 0) AS sold_units,
         CAST(ceil(greatest(greatest(coalesce(sold, 0), 0) - available, 0)) AS BIGINT) AS need_units
  FROM latest LEFT JOIN sales USING (loc, sku_id) WHERE loc IN (SELECT loc FROM hier_invloc WHERE loctype = {STORE})),
supplies AS (
  SELECT sku_id, CAST(sum(available) * 100 AS HUGEINT) AS hundredths FROM latest
  WHERE loc IN (SELECT loc FROM hier_invloc WHERE loctype = {DISTRIBUTION_CENTRE}) GROUP BY 1),
totals AS (SELECT *, sum(need_units) OVER (PARTITION BY sku_id) AS total, coalesce(hundredths, 0) AS supply FROM needs LEFT JOIN supplies USING (sku_id))
SELECT loc, sku_id, CAST(available AS DECIMAL(18,2)) AS available, CAST(sold_units AS DECIMAL(18,2)) AS sold_units, need_units,
       CAST(CASE WHEN total * 100 <= supply THEN need_units ELSE need_units * supply // (total * 100) END AS BIGINT) AS ship_units
FROM totals
"""


def weekly_stock_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and value of the stock at each week's end, per location type, bucket and ownership.

    A location counts with its last delivered day of the week.  Units are
    valued at the SKU's last known landed cost; those without one are listed.
    """
    inventory = read_table(spark, data_dir, "fact_inventory")
    weeks = read_table(spark, data_dir, "hier_clnd").select("fscldt_id", "fsclwk_id").filter(F.col("fsclwk_id").isNotNull()).distinct()
    # One row per location and day meets the calendar, not every SKU's.
    delivered = inventory.select("loc", "fscldt_id").distinct().join(weeks, "fscldt_id")
    ends = delivered.groupBy("loc", "fsclwk_id").agg(F.max("fscldt_id").alias("fscldt_id"))
    locations = read_table(spark, data_dir, "hier_invloc").select("loc", "loctype")
    statuses = read_table(spark, data_dir, "hier_invstatus").select("code_id", "bckt_id", "ownrshp_id")
    # Parquet packs stock rows into few bytes, so Spark would take millions of them for a table to broadcast.
    held = inventory.join(ends.hint("merge"), ["loc", "fscldt_id"]).distinct().join(locations, "loc", "left").join(statuses, "code_id", "left")
    group = ["fsclwk_id", "loctype", "bckt_id", "ownrshp_id"]
    # Units of one SKU and day share a cost, so they are summed before they meet it.
    held = held.groupBy(*group, "sku_id", "fscldt_id").agg(exact_sum("onhand_units", "units", scale=MEASURE_SCALE))
    costs = carry_costs_forward(held.select("fscldt_id", "sku_id").distinct(), read_table(spark, data_dir, "fact_averagecosts"))
    cost = F.col("average_unit_landedcost")
    return held.join(costs, ["fscldt_id", "sku_id"], "left").groupBy(*group).agg(
        exact_sum("units", "units"),
        F.sum(F.col("units") * cost).cast(TOTAL_TYPE).alias("stock_dollars"),
        F.coalesce(F.sum(F.when(cost.isNull(), F.col("units"))), F.lit(0)).cast(TOTAL_TYPE).alias("uncosted_units"),
    )


def stock_by_day(inventory: DataFrame, statuses: DataFrame, sales: DataFrame | None = None) -> DataFrame:
    """Sellable ``stock`` of each pair on each day on which it is known, and the units ``sold`` that day.

    Rows delivered twice count once.  A day with only unsellable units has a
    stock of 0; a day with a sellable row without units is unknown and left
    out.  ``sales`` holds (loc, sku_id, fscldt_id, sold), with any number of
    rows a day; they join the stock's in one grouping, and days without stock
    rows drop.
    """
    sellable = statuses.filter(F.col("bckt_id") == SELLABLE).select("code_id", F.lit(True).alias("sellable")).distinct()
    rows = inventory.select(*PAIR, "fscldt_id", "code_id", "onhand_units", F.lit(True).alias("counted"), F.lit(None).cast(TOTAL_TYPE).alias("sold"))
    if sales is not None:
        rows = rows.unionByName(sales, allowMissingColumns=True)
    # Parquet packs very many stock rows into one task's part of a file, so they meet before any are grouped.
    once = met_by(rows, PAIR, rows.count()).groupBy(*PAIR, "fscldt_id", "code_id", "onhand_units", "counted")
    rows = once.agg(exact_sum("sold", "sold", scale=MEASURE_SCALE)).join(F.broadcast(sellable), "code_id", "left")
    units = F.when(F.col("sellable"), F.col("onhand_units")).otherwise(0)
    rows = rows.select(*PAIR, "fscldt_id", units.cast("decimal(10,2)").alias("units"), F.when(F.col("counted"), units.isNotNull()).alias("known"), "sold")
    days = rows.groupBy(*PAIR, "fscldt_id").agg(
        exact_sum("units", "stock", scale=MEASURE_SCALE), F.bool_and("known").alias("known"), F.coalesce(F.sum("sold"), F.lit(0)).cast(TOTAL_TYPE).alias("sold")
    )
    return days.filter("known").drop("known")


def _locations(spark: SparkSession, data_dir: str, *types: int) -> DataFrame:
    locations = read_table(spark, data_dir, "hier_invloc").select("loc", "loctype")
    return locations.filter(F.col("loctype").isin(*types))


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = staged_lines(read_table(spark, data_dir, "fact_transactions")).withColumnRenamed("pos_site_id", "loc")
    return lines.filter(all_not_null([*PAIR, "fscldt_id"]))


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unbroken run of known days on which a store had nothing to sell of a SKU, with the units it lost.

    Lost units are the days out times the pair's mean sales on days with stock.
    """
    stores = _locations(spark, data_dir, STORE).select("loc")
    sales = _sales(spark, data_dir).select(*PAIR, "fscldt_id", F.col("sales_units").alias("sold"))
    inventory = read_table(spark, data_dir, "fact_inventory").join(stores, "loc", "left_semi")
    days = stock_by_day(inventory, read_table(spark, data_dir, "hier_invstatus"), sales.join(stores, "loc", "left_semi"))
    pair = Window.partitionBy(*PAIR)
    so_far = pair.orderBy("fscldt_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stocked = F.col("stock") > 0
    # Days out of stock with as many stocked days before them belong to one spell.
    days = days.withColumn("spell", F.count(F.when(stocked, 1)).over(so_far))
    rate = F.try_divide(F.sum(F.when(stocked, F.col("sold"))).over(pair).cast("double"), F.count(F.when(stocked, 1)).over(pair))
    days = days.withColumn("rate", F.greatest(rate, F.lit(0.0)))
    return days.filter(~stocked).groupBy(*PAIR, "spell").agg(
        F.min("fscldt_id").alias("first_day"),
        F.max("fscldt_id").alias("last_day"),
        F.count(F.lit(1)).alias("days_out"),
        (F.count(F.lit(1)) * F.max("rate")).alias("lost_units"),
    ).drop("spell")


def replenishment_plan(
    spark: SparkSession, data_dir: str, plan_day: int = PLAN_DAY, first_sales_day: int = FIRST_SALES_DAY
) -> DataFrame:
    """Units that every store needs of each SKU for the next weeks, and what the distribution centres can ship.

    A store needs what it sold since ``first_sales_day`` less what it has.  If
    a SKU runs short, every store gets the same share of its need, rounded
    down, so a SKU never ships more than its supply.
    """
    places = _locations(spark, data_dir, STORE, DISTRIBUTION_CENTRE)
    inventory = read_table(spark, data_dir, "fact_inventory").filter(F.col("fscldt_id") <= plan_day).join(places, "loc", "left_semi")
    latest = stock_by_day(inventory, read_table(spark, data_dir, "hier_invstatus")).groupBy(*PAIR)
    none = F.lit(0).cast(TOTAL_TYPE)
    latest = latest.agg(F.greatest(F.max_by("stock", "fscldt_id"), none).alias("available"))
    sold = _sales(spark, data_dir).filter(F.col("fscldt_id").between(first_sales_day, plan_day))
    sold = sold.groupBy(*PAIR).agg(exact_sum("sales_units", "sold_units", scale=MEASURE_SCALE))
    pairs = latest.join(sold, PAIR, "left").join(places, "loc")
    pairs = pairs.withColumn("sold_units", F.greatest(F.coalesce("sold_units", none), none))
    is_store = F.col("loctype") == STORE
    need = F.ceil(F.greatest(F.col("sold_units") - F.col("available"), none)).cast("bigint")
    pairs = pairs.withColumn("need_units", F.when(is_store, need))
    # A SKU has one row per location here.
    sku = Window.partitionBy("sku_id")
    supply = F.coalesce(F.sum(F.when(~is_store, F.col("available"))).over(sku), none)
    pairs = pairs.withColumns({"supply": (supply * 100).cast("decimal(20,0)"), "total": (F.sum("need_units").over(sku) * 100).cast("decimal(20,0)")})
    share = F.expr("CAST(need_units AS DECIMAL(17,0)) * supply DIV total")
    ship = F.when(F.col("total") <= F.col("supply"), F.col("need_units")).otherwise(share)
    return pairs.filter(is_store).select(*PAIR, "available", "sold_units", "need_units", ship.alias("ship_units"))

"""The wide order-line table that reporting tools read: one row per line with its labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.cleaning import staged_lines
from tillroll.plans.publish import publish, read_current
from tillroll.plans.reports import LINES_SQL
from tillroll.session import ensure_utc, new_work_dir, read_table

MART_COLUMNS = (
    "order_id", "line_id", "type", "fscldt_id", "fsclwk_id", "fsclmth_id", "fsclyr_id", "sku_id", "sku_label",
    "dept_id", "dept_label", "pos_site_id", "site_label", "chnl_label", "dstr_label", "rgn_label",
    "price_substate_id", "state_label", "sales_units", "sales_dollars", "discount_dollars",
)

# DuckDB SQL for order lines with their calendar, product, site, store and price attributes.
SALES_LINE_MART_SQL = f"""
SELECT {", ".join(MART_COLUMNS)}
FROM ({LINES_SQL}) l
LEFT JOIN (SELECT fscldt_id, fsclwk_id, fsclmth_id, fsclyr_id FROM hier_clnd) c USING (fscldt_id)
LEFT JOIN (SELECT sku_id, sku_label, dept_id, dept_label FROM hier_prod) p USING (sku_id)
LEFT JOIN (SELECT site_id AS pos_site_id, site_label, chnl_label FROM hier_possite) s USING (pos_site_id)
LEFT JOIN (SELECT str AS pos_site_id, dstr_label, rgn_label FROM hier_rtlloc) r USING (pos_site_id)
LEFT JOIN (SELECT trim(substate_id) AS substate, state_label FROM hier_pricestate) t
  ON t.substate = CAST(l.price_substate_id AS VARCHAR)
"""


def wide_lines(lines: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """Staged lines with the attributes of every dimension; no line is lost for want of one.

    A day listed twice in the calendar gives two rows, as in the weekly totals.
    """
    calendar = dimensions["hier_clnd"].select("fscldt_id", "fsclwk_id", "fsclmth_id", "fsclyr_id")
    products = dimensions["hier_prod"].select("sku_id", "sku_label", "dept_id", "dept_label")
    sites = dimensions["hier_possite"].select(F.col("site_id").alias("pos_site_id"), "site_label", "chnl_label")
    stores = dimensions["hier_rtlloc"].select(F.col("str").alias("pos_site_id"), "dstr_label", "rgn_label")
    states = dimensions["hier_pricestate"].select(F.trim("substate_id").alias("substate"), "state_label")
    return (
        lines.join(calendar, "fscldt_id", "left")
        .join(products, "sku_id", "left")
        .join(sites, "pos_site_id", "left")
        .join(stores, "pos_site_id", "left")
        .join(states, F.col("price_substate_id").cast("string") == F.col("substate"), "left")
        .select(*MART_COLUMNS)
    )


def write_sales_line_mart(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Write the wide table under ``root``; a rerun replaces it in one step."""
    ensure_utc(spark)
    names = ("hier_clnd", "hier_prod", "hier_possite", "hier_rtlloc", "hier_pricestate")
    lines = staged_lines(read_table(spark, data_dir, "fact_transactions"))
    publish(spark, wide_lines(lines, {name: read_table(spark, data_dir, name) for name in names}), root)
    return read_current(spark, root)


def sales_line_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line with its calendar, product, site, store and price attributes in one table."""
    return write_sales_line_mart(spark, data_dir, new_work_dir(spark, "sales_line_mart"))

"""Stock reports against DuckDB SQL and small cases counted by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest
from rowcheck import assert_same_rows, duck_rows, spark_rows

from tillroll.operators import joins
from tillroll.plans import inventory, planning

INVENTORY = "fscldt_id long, loc long, sku_id long, code_id string, onhand_units decimal(10,2)"


@pytest.mark.parametrize("name", ["weekly_stock_value", "stockout_spells", "replenishment_plan"])
def test_report_matches_duckdb_sql(spark, odd_dir, name):
    rows = spark_rows(getattr(inventory, name)(spark, odd_dir))
    assert rows
    assert_same_rows(rows, duck_rows(odd_dir, getattr(inventory, f"{name.upper()}_SQL")))


def _write(spark, root: str, **tables) -> str:
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def _tables(spark, root: str, stock: list, sales: list) -> str:
    """Two stores (1, 2), a distribution centre (3); made-up stock and sales (site, SKU, day, units)."""
    lines = [(n, 1, "Sale", site, sku, day, Decimal(units)) for n, (site, sku, day, units) in enumerate(sales)]
    return _write(
        spark, root,
        fact_inventory=([(d, loc, sku, code, None if u is None else Decimal(u)) for d, loc, sku, code, u in stock], INVENTORY),
        hier_invloc=([(1, 1), (2, 1), (3, 2)], "loc long, loctype long"),
        hier_invstatus=([("OH", "AVL", "OWN"), ("DMG", "UNA", "OWN")], "code_id string, bckt_id string, ownrshp_id string"),
        fact_transactions=(lines, "order_id long, line_id int, type string, pos_site_id long, sku_id long, fscldt_id long, sales_units decimal(10,2)"),
    )


def test_stock_rows_are_not_broadcast(spark, odd_dir, capsys):
    inventory.weekly_stock_value(spark, odd_dir).explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line and "[loc#" in line and "fscldt_id#" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_unknown_days_neither_end_nor_lengthen_a_spell(spark, scratch_dir):
    stock = [(20250101, 1, 7, "OH", 5), (20250102, 1, 7, "OH", 0), (20250103, 1, 7, "OH", None), (20250104, 1, 7, "DMG", 9)]
    stock += [(20250105, 1, 7, "OH", 2), (20250105, 1, 7, "OH", 2), (20250106, 1, 7, "OH", -1), (20250106, 3, 7, "OH", 0)]
    sales = [(1, 7, 20250101, 3), (1, 7, 20250105, 1), (1, 7, 20250102, 50)]
    out = inventory.stockout_spells(spark, _tables(spark, scratch_dir, stock, sales)).collect()
    # Two units a day are sold on days with stock; the distribution centre has no spells.
    assert sorted(map(tuple, out)) == [(1, 7, 20250102, 20250104, 2, 4.0), (1, 7, 20250106, 20250106, 1, 2.0)]


def test_a_short_supply_is_shared_by_need(spark, scratch_dir):
    day = inventory.PLAN_DAY
    stock = [(day, 1, 7, "OH", 1), (day, 2, 7, "OH", -4), (day, 3, 7, "OH", 5), (day, 1, 8, "OH", 0), (day - 1, 1, 9, "OH", 3), (day, 1, 9, "OH", None)]
    sales = [(1, 7, day, 5), (2, 7, day, "7.5"), (1, 8, day, 2), (1, 9, inventory.FIRST_SALES_DAY - 1, 50)]
    out = inventory.replenishment_plan(spark, _tables(spark, scratch_dir, stock, sales)).collect()
    found = {(r.loc, r.sku_id): (r.available, r.need_units, r.ship_units) for r in out}
    # 12 units are needed of SKU 7 and 5 are there; nothing is there of SKU 8; SKU 9 has its stock of the day before.
    assert found == {(1, 7): (1, 4, 1), (2, 7): (0, 8, 3), (1, 8): (0, 2, 0), (1, 9): (3, 0, 0)}


def test_costs_are_carried_forward(spark):
    days = spark.createDataFrame([(1, 7), (3, 7), (3, 8)], "fscldt_id long, sku_id long")
    costs = [(2, 7, Decimal("1.5")), (3, 7, None), (4, 7, Decimal(9))]
    costs = spark.createDataFrame(costs, "fscldt_id long, sku_id long, average_unit_landedcost decimal(10,4)")
    assert sorted(map(tuple, planning.carry_costs_forward(days, costs).collect())) == [(1, 7, None, None), (3, 7, Decimal("1.5"), 2), (3, 8, None, None)]


def test_tasks_hold_no_more_stock_rows_as_the_table_grows(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_HELD", 10)
    statuses = spark.createDataFrame([("OH", "AVL")], "code_id string, bckt_id string")
    stock = spark.range(400).selectExpr("id % 3 AS fscldt_id", "id AS loc", "id % 7 AS sku_id", "string(id % 5) AS code_id", "CAST(id % 9 AS DECIMAL(10,2)) AS onhand_units")
    plan = inventory.stock_by_day(stock, statuses)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(loc") == plan.count(", 40), REPARTITION_BY_NUM") == 1


def test_stock_and_sales_are_shuffled_once_by_pair(spark, capsys):
    statuses = spark.createDataFrame([("OH", "AVL")], "code_id string, bckt_id string")
    stock = spark.range(9).selectExpr("20250101L AS fscldt_id", "id AS loc", "7L AS sku_id", "'OH' AS code_id", "1.00BD AS onhand_units")
    sales = spark.range(9).selectExpr("id AS loc", "7L AS sku_id", "20250101L AS fscldt_id", "CAST(id AS DECIMAL(18,2)) AS sold")
    days = inventory.stock_by_day(stock, statuses, sales)
    assert sorted((r.loc, r.stock, r.sold) for r in days.collect()) == [(k, 1, k) for k in range(9)]
    days.explain()
    assert capsys.readouterr().out.split("Initial Plan")[0].count("Exchange hashpartitioning(loc") == 1


def test_sales_lines_count_as_rows_of_a_task_and_equal_ones_add_up(spark, monkeypatch):
    monkeypatch.setattr("tillroll.operators.joins.ROWS_HELD", 10)
    statuses = spark.createDataFrame([("OH", "AVL")], "code_id string, bckt_id string")
    stock = spark.range(100).selectExpr("20250101L AS fscldt_id", "id AS loc", "7L AS sku_id", "'OH' AS code_id", "1.00BD AS onhand_units")
    sales = spark.range(300).selectExpr("id % 100 AS loc", "7L AS sku_id", "20250101L AS fscldt_id", "CAST(2 AS DECIMAL(10,2)) AS sold")
    days = inventory.stock_by_day(stock, statuses, sales)
    assert [(r.stock, r.sold) for r in days.collect()] == [(1, 6)] * 100
    assert ", 40), REPARTITION_BY_NUM" in days._jdf.queryExecution().executedPlan().toString()


def test_a_large_table_is_dealt_out_to_few_tasks_first(spark, monkeypatch):
    monkeypatch.setattr("tillroll.operators.joins.ROWS_HELD", 2)
    statuses = spark.createDataFrame([("OH", "AVL")], "code_id string, bckt_id string")
    stock = spark.range(500).selectExpr("20250101L AS fscldt_id", "id AS loc", "7L AS sku_id", "'OH' AS code_id", "1.00BD AS onhand_units")
    days = inventory.stock_by_day(stock, statuses)
    plan = days._jdf.queryExecution().executedPlan().toString()
    assert plan.index(", 250), REPARTITION_BY_NUM") < plan.index(", 200), REPARTITION_BY_NUM")
    assert sorted(r.loc for r in days.collect()) == list(range(500))

"""Declared layouts of the retail star schema.

One :class:`TableSpec` per table drives reading extracts by position, cleaning
(which columns are keys, which get a fill), the staging DDL and the data-quality
checks (text length limits).  Types are the warehouse types: ``INT`` ids are
32-bit, order ids are 64-bit, money is an exact decimal.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import types as T

_SIMPLE_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "boolean": T.BooleanType(),
    "double": T.DoubleType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "timestamp": T.TimestampType(),
}
_DECIMAL = re.compile(r"decimal\((\d+),\s*(\d+)\)")


def spark_type(name: str) -> T.DataType:
    """Spark type for a type name used in the specs (``bigint``, ``decimal(10,2)``, ...)."""
    m = _DECIMAL.fullmatch(name)
    if m:
        return T.DecimalType(int(m.group(1)), int(m.group(2)))
    return _SIMPLE_TYPES[name]


@dataclass(frozen=True)
class ColumnSpec:
    """One declared column.

    ``nullable`` is the cleaning job's flag: ``False`` switches the fill off
    for that column (keys, the raw posting time and the price state id); it is
    not a ``NOT NULL`` constraint.  ``max_length`` is the ``VARCHAR(n)`` limit.
    """

    name: str
    type: str
    nullable: bool = True
    max_length: int | None = None

    @property
    def data_type(self) -> T.DataType:
        return spark_type(self.type)

    @property
    def ddl_type(self) -> str:
        if self.max_length is not None:
            return f"VARCHAR({self.max_length})"
        return self.type.upper()


@dataclass(frozen=True)
class TableSpec:
    """A table: ordered columns and the declared (unenforced) key."""

    name: str
    columns: tuple[ColumnSpec, ...]
    keys: tuple[str, ...]

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")

    def schema(self, overrides: dict[str, str] | None = None) -> T.StructType:
        """Read schema; every field nullable, as a text reader produces it."""
        overrides = overrides or {}
        return T.StructType(
            [T.StructField(c.name, spark_type(overrides.get(c.name, c.type)), True) for c in self.columns]
        )

    @property
    def is_fact(self) -> bool:
        """Fact tables grow with the business; dimensions stay small."""
        return self.name.startswith("fact_")

    @property
    def extract_file_name(self) -> str:
        """Landed file name: table ``a_b`` arrives as ``a.b.dlm.gz``."""
        return self.name.replace("_", ".") + ".dlm.gz"

    @property
    def length_limits(self) -> dict[str, int]:
        return {c.name: c.max_length for c in self.columns if c.max_length is not None}


def _c(name: str, type_: str, *, key: bool = False, fill: bool = True, limit: int | None = None) -> ColumnSpec:
    return ColumnSpec(name, type_, nullable=fill and not key, max_length=limit)


def _s(name: str, limit: int, **kw) -> ColumnSpec:
    return _c(name, "string", limit=limit, **kw)


FACT_TRANSACTIONS = TableSpec(
    "fact_transactions",
    (
        _c("order_id", "bigint", key=True),
        _c("line_id", "int", key=True),
        _s("type", 50),
        # Raw posting time arrives as text and becomes a timestamp when cleaned.
        _c("dt", "string", fill=False),
        _c("pos_site_id", "int"),
        _c("sku_id", "int"),
        _c("fscldt_id", "int"),
        _c("price_substate_id", "int"),
        _c("sales_units", "decimal(10,2)"),
        _c("sales_dollars", "decimal(10,2)"),
        _c("discount_dollars", "decimal(10,2)"),
        _c("original_order_id", "bigint"),
        _c("original_line_id", "int"),
    ),
    ("order_id", "line_id"),
)

FACT_AVERAGECOSTS = TableSpec(
    "fact_averagecosts",
    (
        _c("fscldt_id", "int", key=True),
        _c("sku_id", "int", key=True),
        _c("average_unit_standardcost", "decimal(10,4)"),
        _c("average_unit_landedcost", "decimal(10,4)"),
    ),
    ("fscldt_id", "sku_id"),
)

HIER_CLND = TableSpec(
    "hier_clnd",
    (
        _c("fscldt_id", "int", key=True),
        _s("fscldt_label", 50),
        _c("fsclwk_id", "int"),
        _s("fsclwk_label", 50),
        _c("fsclmth_id", "int"),
        _s("fsclmth_label", 50),
        _c("fsclqrtr_id", "int"),
        _s("fsclqrtr_label", 50),
        _c("fsclyr_id", "int"),
        _s("fsclyr_label", 50),
        _c("ssn_id", "int"),
        _s("ssn_label", 50),
        _c("ly_fscldt_id", "int"),
        _c("lly_fscldt_id", "int"),
        _c("fscldow", "int"),
        _c("fscldom", "int"),
        _c("fscldoq", "int"),
        _c("fscldoy", "int"),
        _c("fsclwoy", "int"),
        _c("fsclmoy", "int"),
        _c("fsclqoy", "int"),
        _c("date", "date"),
    ),
    ("fscldt_id",),
)

HIER_PROD = TableSpec(
    "hier_prod",
    (
        _c("sku_id", "int", key=True),
        _s("sku_label", 255),
        _c("stylclr_id", "int"),
        _s("stylclr_label", 255),
        _c("styl_id", "int"),
        _s("styl_label", 255),
        _c("subcat_id", "int"),
        _s("subcat_label", 255),
        _c("cat_id", "int"),
        _s("cat_label", 255),
        _c("dept_id", "int"),
        _s("dept_label", 255),
        _c("issvc", "boolean"),
        _c("isasmbly", "boolean"),
        _c("isnfs", "boolean"),
    ),
    ("sku_id",),
)

HIER_INVSTATUS = TableSpec(
    "hier_invstatus",
    (
        _s("code_id", 20, key=True),
        _s("code_label", 100),
        _s("bckt_id", 20),
        _s("bckt_label", 100),
        _s("ownrshp_id", 20),
        _s("ownrshp_label", 100),
    ),
    ("code_id",),
)

HIER_RTLLOC = TableSpec(
    "hier_rtlloc",
    (
        _c("str", "int", key=True),
        _s("str_label", 255),
        _c("dstr", "int"),
        _s("dstr_label", 255),
        _c("rgn", "int"),
        _s("rgn_label", 255),
    ),
    ("str",),
)

HIER_POSSITE = TableSpec(
    "hier_possite",
    (
        _c("site_id", "int", key=True),
        _s("site_label", 255),
        _c("subchnl_id", "int"),
        _s("subchnl_label", 255),
        _c("chnl_id", "int"),
        _s("chnl_label", 255),
    ),
    ("site_id",),
)

HIER_INVLOC = TableSpec(
    "hier_invloc",
    (
        _c("loc", "int", key=True),
        _s("loc_label", 255),
        _c("loctype", "int"),
        _s("loctype_label", 255),
    ),
    ("loc",),
)

HIER_HLDY = TableSpec(
    "hier_hldy",
    (
        _s("hldy_id", 50, key=True),
        _s("hldy_label", 100),
    ),
    ("hldy_id",),
)

HIER_PRICESTATE = TableSpec(
    "hier_pricestate",
    (
        _s("substate_id", 10, key=True),
        _s("substate_label", 50),
        # Declared non-nullable without being a key: never filled, NULL allowed.
        _s("state_id", 10, fill=False),
        _s("state_label", 50),
    ),
    ("substate_id",),
)

# The ten staged tables, in the order the cleaning job processes them.
STAGING_TABLES: tuple[TableSpec, ...] = (
    FACT_TRANSACTIONS,
    FACT_AVERAGECOSTS,
    HIER_CLND,
    HIER_PROD,
    HIER_INVSTATUS,
    HIER_RTLLOC,
    HIER_POSSITE,
    HIER_INVLOC,
    HIER_HLDY,
    HIER_PRICESTATE,
)

SPECS: dict[str, TableSpec] = {s.name: s for s in STAGING_TABLES}

# The weekly sales aggregate: grain columns are NOT NULL, last_updated defaults to now.
WEEKLY_SALES_GRAIN: tuple[str, ...] = ("pos_site_id", "sku_id", "fsclwk_id", "price_substate_id", "type")
SALES_MEASURES: tuple[str, ...] = ("sales_units", "sales_dollars", "discount_dollars")

MVIEW_WEEKLY_SALES = TableSpec(
    "mview_weekly_sales",
    (
        ColumnSpec("pos_site_id", "bigint", nullable=False),
        ColumnSpec("sku_id", "bigint", nullable=False),
        ColumnSpec("fsclwk_id", "bigint", nullable=False),
        ColumnSpec("price_substate_id", "bigint", nullable=False),
        ColumnSpec("type", "string", nullable=False, max_length=50),
        ColumnSpec("total_sales_units", "decimal(18,2)"),
        ColumnSpec("total_sales_dollars", "decimal(18,2)"),
        ColumnSpec("total_discount_dollars", "decimal(18,2)"),
        ColumnSpec("last_updated", "timestamp_ntz"),
    ),
    (),
)

ALL_SPECS: tuple[TableSpec, ...] = STAGING_TABLES + (MVIEW_WEEKLY_SALES,)

# Typed columns of a landed transaction extract, bound by position.  type and
# dt stay text; conversion of the rest is strict (see functions.fields).
LANDED_TRANSACTION_TYPES: dict[str, str] = {c.name: c.type for c in FACT_TRANSACTIONS.columns}

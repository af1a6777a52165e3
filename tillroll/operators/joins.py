"""Joins of order lines to the calendar and to dimensions.

Spark picks each join from the sizes in bytes: small sides are broadcast, others
meet in a sort-merge join, where AQE splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def with_calendar(
    lines: DataFrame,
    calendar: DataFrame,
    columns: tuple[str, ...] = ("fsclwk_id",),
) -> DataFrame:
    """Inner equi-join of lines to every calendar row with their ``fscldt_id``.

    Unmatched and NULL days drop; a day listed twice counts twice.  Only
    ``fscldt_id`` and ``columns`` of the calendar are read.
    """
    cal = calendar.select("fscldt_id", *columns).filter(F.col("fscldt_id").isNotNull())
    return lines.join(cal, "fscldt_id", "inner")


def sum_through_dimension(
    lines: DataFrame,
    dimension: DataFrame,
    line_key: str,
    dimension_key: str,
    attributes: tuple[str, ...],
    group: tuple[str, ...],
    sums: dict[str, str],
    count_as: str | None = None,
    how: str = "left",
) -> DataFrame:
    """Sum line measures by ``group``, where ``group`` may use dimension ``attributes``.

    ``sums`` maps output names to line columns.  Lines are summed to the
    dimension key and the other group columns first, so only partial sums reach
    the join, never the raw lines.  Sums stay exact, and NULL when every value
    is NULL.
    """
    dim = dimension.select(F.col(dimension_key).alias("__dim_key"), *attributes).filter(F.col("__dim_key").isNotNull())
    line_group = [c for c in group if c not in attributes]
    partial_aggs = [F.sum(src).alias(f"__p_{out}") for out, src in sums.items()]
    partial_aggs.append(F.count(F.lit(1)).alias("__p_n"))
    partial = lines.groupBy(*dict.fromkeys(line_group + [line_key])).agg(*partial_aggs)
    joined = partial.join(dim, partial[line_key] == F.col("__dim_key"), how)
    aggs = [F.sum(f"__p_{out}").alias(out) for out in sums]
    if count_as:
        aggs.append(F.sum("__p_n").alias(count_as))
    return joined.groupBy(*group).agg(*aggs)


#: Rows that meet in one task where it has to hold all of them.
ROWS_HELD = 250_000
#: Up to so many partitions a task passes its rows on as they come; for more it first holds and sorts them.
PARTS_UNSORTED = 200


def met_by(rows: DataFrame, keys: list[str], count: int) -> DataFrame:
    """``rows`` shuffled by ``keys`` into tasks of about ROWS_HELD rows, ``count`` being the number of rows.

    So a task's memory doesn't grow with the table, and groupings and windows by ``keys``
    need no other shuffle.  A large table is dealt out twice, as one task may read very
    many rows of a well packed file, and would have to sort them all.
    """
    parts = max(rows.sparkSession.sparkContext.defaultParallelism, -(-count // ROWS_HELD))
    if parts > PARTS_UNSORTED:
        # Spark would take two shuffles in a row for one; counting rows in between keeps both.
        rows = rows.repartition(PARTS_UNSORTED, *keys).observe(Observation(), F.count(F.lit(1)).alias("n"))
    return rows.repartition(parts, *keys)


#: Bits of a bitmap of ids: about sixteen for each id, so few others pass, and 128 MB at most.
BITS_PER_ID = 16
MOST_BITS = 1 << 30


def _spot(column: str, bits: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(bits)) + 1


def with_hint(rows: DataFrame, column: str, ids: DataFrame, hint: str) -> DataFrame:
    """``rows`` with a boolean column ``hint``: false only where ``column`` is not in the one column of ``ids``.

    A few other rows are true as well.  The ids set bits of a bitmap, which is
    broadcast, so ``rows`` are not shuffled.  Too many ids for the largest bitmap
    only make more rows true.
    """
    bits = min(MOST_BITS, 1 << max(20, (BITS_PER_ID * ids.count()).bit_length()))
    spots = ids.select(_spot(ids.columns[0], bits).alias("__spot"))
    parts = spots.groupBy(F.bitmap_bucket_number("__spot").alias("__part"))
    parts = parts.agg(F.bitmap_construct_agg(F.bitmap_bit_position("__spot")).alias("__bits"))
    at = F.bitmap_bit_position(_spot(column, bits))
    byte = F.conv(F.hex(F.substring("__bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    found = rows.join(F.broadcast(parts), F.bitmap_bucket_number(_spot(column, bits)) == F.col("__part"), "left")
    return found.withColumn(hint, F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))).drop("__part", "__bits")


def possibly_named(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """All rows whose ``column`` is in the one column of ``ids``, and a few others, without a shuffle of ``rows``."""
    return with_hint(rows, column, ids, "__named").where("__named").drop("__named")

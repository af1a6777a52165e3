"""The stream's per-batch merge is idempotent, so a replayed epoch cannot double count."""

from __future__ import annotations

import os
from decimal import Decimal

from rowcheck import assert_same_rows, spark_rows

from tillroll.specs import FACT_TRANSACTIONS
from tillroll.streaming.weekly import STREAMED_SCHEMA, merge_groups, streamed_weekly_sales, weekly_sales_stream

D = Decimal


def test_replayed_batch_changes_nothing(spark):
    current = spark.createDataFrame(
        [(1, 10, 202401, 1, "Sale", D("1.00"), D("2.00"), None), (1, 11, 202401, 1, "Sale", D("3.00"), D("4.00"), D("0.00"))],
        STREAMED_SCHEMA,
    )
    updated = spark.createDataFrame([(1, 10, 202401, 1, "Sale", D("5.00"), D("6.00"), D("1.00"))], STREAMED_SCHEMA)
    once = merge_groups(current, updated)
    twice = merge_groups(once, updated)
    expected = [(1, 10, 202401, 1, "Sale", D("5.00"), D("6.00"), D("1.00")), (1, 11, 202401, 1, "Sale", D("3.00"), D("4.00"), D("0.00"))]
    assert_same_rows(spark_rows(once), expected)
    assert_same_rows(spark_rows(twice), expected)
    assert_same_rows(spark_rows(merge_groups(current.limit(0), updated)), spark_rows(updated))


def test_totals_are_kept_in_the_aggregate_alone(spark, scratch_dir):
    """Late lines add to their old week over a restart, and the checkpoint holds no second copy of the totals."""
    source, table, checkpoint = f"{scratch_dir}/in", f"{scratch_dir}/table", f"{scratch_dir}/checkpoint"
    calendar = spark.createDataFrame([(20240101, 1), (20240108, 2)], "fscldt_id long, fsclwk_id long")
    schema = FACT_TRANSACTIONS.schema()

    def arrive(*days: int) -> None:
        rows = [(n, 1, None, None, 10, 20, day, 1, D(1), D(2), None, None, None) for n, day in enumerate(days)]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        weekly_sales_stream(spark, source, schema, calendar, table, checkpoint).awaitTermination()

    arrive(20240101, 20240108)
    arrive(20240101)
    # As after a stop between the publish and the end of its micro-batch, which is then replayed.
    os.remove(f"{checkpoint}/commits/1")
    os.remove(f"{checkpoint}/commits/.1.crc")
    arrive(20240108)
    found = {r.fsclwk_id: (r.type, r.total_sales_units, r.total_discount_dollars) for r in streamed_weekly_sales(spark, table).collect()}
    assert found == {1: ("UNKNOWN", 2, None), 2: ("UNKNOWN", 2, None)}
    assert not os.path.exists(f"{checkpoint}/state")

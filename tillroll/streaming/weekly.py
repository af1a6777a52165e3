"""The weekly sales aggregate kept current while staged lines stream in.

Totals are sums, so each micro-batch adds its own weekly sums to the published
totals of the weeks that its lines touch, however old they are, in one commit that
writes only those weeks.  Nothing but the published aggregate holds totals, so memory
doesn't grow with it.  The commit also records the micro-batch, so one that is
replayed after a restart isn't counted again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillroll.operators.aggregates import MEASURE_SCALE, affected_weeks, exact_sum, weekly_sales
from tillroll.operators.cleaning import staged_lines
from tillroll.plans.store import Store, Table
from tillroll.session import ensure_utc
from tillroll.specs import SALES_MEASURES, WEEKLY_SALES_GRAIN

TOTALS = [f"total_{m}" for m in SALES_MEASURES]
STREAMED_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType()) for c in ("pos_site_id", "sku_id", "fsclwk_id", "price_substate_id")]
    + [T.StructField("type", T.StringType())]
    + [T.StructField(t, T.DecimalType(18, 2)) for t in TOTALS]
)


AGGREGATE = "weekly_sales"


def streamed_store(spark: SparkSession, table_root: str) -> Store:
    """The aggregate's store; a publish writes only the weeks that a micro-batch touches."""
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in STREAMED_SCHEMA)
    return Store(spark, table_root, Table(AGGREGATE, columns, "fsclwk_id"))


def merge_groups(current: DataFrame, updated: DataFrame) -> DataFrame:
    """Updated groups replace the same groups of ``current``; other groups stay."""
    keys = list(WEEKLY_SALES_GRAIN)
    kept = current.join(updated.select(*keys), keys, "left_anti")
    return kept.unionByName(updated)


def add_to_totals(store: Store, lines: DataFrame, calendar: DataFrame, stream: str, epoch: int) -> bool:
    """Add a micro-batch's staged lines to the totals of their weeks; False, and no change, if that was done before.

    Epoch 0 starts the totals anew, as a stream without a checkpoint reads all files again.
    """
    done = f"stream {stream} epoch {epoch}"
    if store.committed(done):
        return False
    totals = weekly_sales(lines, calendar)
    if epoch == 0:
        change = store.write(AGGREGATE, totals, None)
    else:
        # There are at most 53 weeks for each year.
        weeks = [r[0] for r in affected_weeks(lines, calendar).collect()]
        both = store.read(AGGREGATE, weeks).unionByName(totals)
        sums = [exact_sum(t, t, scale=MEASURE_SCALE) for t in TOTALS]
        change = store.write(AGGREGATE, both.groupBy(*WEEKLY_SALES_GRAIN).agg(*sums), weeks)
    # Only the newest epoch can be replayed.
    return store.commit(change, commit_id=done, only_id=True)


def weekly_sales_stream(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    calendar: DataFrame,
    table_root: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
):
    """Start the stream keeping the weekly aggregate under ``table_root`` current; returns the query."""
    ensure_utc(spark)
    lines = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)

    def publish_batch(batch: DataFrame, epoch_id: int) -> None:
        stream = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        add_to_totals(streamed_store(spark, table_root), staged_lines(batch), calendar, stream, epoch_id)

    writer = lines.writeStream.foreachBatch(publish_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def streamed_weekly_sales(spark: SparkSession, table_root: str) -> DataFrame:
    """The aggregate as last published by the stream."""
    return streamed_store(spark, table_root).read(AGGREGATE)

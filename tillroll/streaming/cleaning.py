"""Order lines cleaned continuously and appended to staging.

The Parquet file sink commits each micro-batch through its metadata log, and
the checkpoint records source progress, so across restarts no row is lost or
doubled; readers of the sink folder see committed batches only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillroll.operators.cleaning import clean_transactions
from tillroll.session import ensure_utc


def cleaning_stream(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    sink_dir: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
):
    """Start cleaning order lines arriving as Parquet files in ``source_dir``; returns the query."""
    ensure_utc(spark)
    lines = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    writer = (
        clean_transactions(lines)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def cleaned_rows(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The committed rows of the cleaning stream's sink."""
    return spark.read.parquet(sink_dir)

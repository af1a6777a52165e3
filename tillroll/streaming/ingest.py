"""Landed order-line files ingested as a stream.

The file source keeps, in its checkpoint, which files it has read, so each
file is read exactly once across restarts.  Each micro-batch numbers its
files' lines and writes typed rows to its own epoch folder under the staging
path; a replayed epoch overwrites its folder, so rows are never doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import ensure_utc
from tillroll.sources.landed import TRANSACTION_FILE_GLOB, ingest_transaction_lines, number_lines
from tillroll.specs import FACT_TRANSACTIONS

INGESTED_SCHEMA = "file_name string, line_no bigint, " + ", ".join(
    f"{c.name} {c.type}" for c in FACT_TRANSACTIONS.columns
)


def landed_ingest_stream(
    spark: SparkSession,
    watch_root: str,
    staging_path: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
):
    """Start the stream from ``watch_root`` into ``staging_path``; returns the StreamingQuery."""
    ensure_utc(spark)
    text = (
        spark.readStream.option("lineSep", "\n")
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", TRANSACTION_FILE_GLOB)
        .text(watch_root)
        .select("value", "_metadata.file_path", "_metadata.file_block_start")
    )

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        rows = ingest_transaction_lines(number_lines(batch, watch_root))
        rows.write.mode("overwrite").parquet(f"{staging_path.rstrip('/')}/epoch={epoch_id}")

    writer = text.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def ingested_rows(spark: SparkSession, staging_path: str) -> DataFrame:
    """Every row the stream has appended to staging."""
    try:
        rows = spark.read.schema(INGESTED_SCHEMA + ", epoch bigint").parquet(staging_path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], INGESTED_SCHEMA)
        raise
    return rows.drop("epoch")


def stream_landed_transactions(spark: SparkSession, watch_root: str, work_dir: str) -> DataFrame:
    """Run the ingest stream over what has landed (resuming from its checkpoint) and return staging."""
    staging = f"{work_dir.rstrip('/')}/staging/fact_transactions"
    query = landed_ingest_stream(spark, watch_root, staging, f"{work_dir.rstrip('/')}/checkpoints/ingest")
    query.awaitTermination()
    return ingested_rows(spark, staging).select("file_name", "line_no", *[F.col(c) for c in FACT_TRANSACTIONS.column_names])

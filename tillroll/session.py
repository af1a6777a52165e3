"""Session-level helpers: time zone, shared work folders and table reads."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.files import identity


def ensure_utc(spark: SparkSession) -> None:
    """All timestamps are UTC wall-clock values; make the session agree."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Only a local-mode session without the setting gets a fresh folder of its
    own (and the setting is then filled in), so that nothing on a cluster ever
    lands in a machine-local temporary directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if root:
        return str(root).rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="tillroll-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint root."""
    root = checkpoint_root(spark)
    path = f"{root}/tillroll-work/{purpose}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def lasting_work_dir(spark: SparkSession, purpose: str, *inputs: DataFrame) -> str:
    """A folder under the shared checkpoint root that a later run over the same input files finds again."""
    files = sorted(identity(spark, path) for df in inputs for path in df.inputFiles())
    return f"{checkpoint_root(spark)}/tillroll-work/{purpose}-{hashlib.sha256(chr(10).join(files).encode()).hexdigest()[:16]}"


def utc_literal(at) -> Column:
    """A ``timestamp_ntz`` literal for a UTC wall-clock ``datetime`` (or its ISO text).

    Built from text, so neither the Python process's nor the session's time
    zone can shift it.
    """
    text = at if isinstance(at, str) else at.isoformat(sep=" ")
    return F.lit(text).cast("timestamp_ntz")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet at ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")

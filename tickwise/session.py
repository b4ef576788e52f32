"""Session helpers shared by every job."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def ensure_utc(spark: SparkSession) -> SparkSession:
    """All times in this library are UTC instants; make text output and
    date extraction agree with that regardless of the cluster default."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Read from the session (``spark.checkpoint.dir``). Only a session inside
    one process may do without: it gets a temporary folder of its own.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        value = tempfile.mkdtemp(prefix="tickwise-")
        spark.sparkContext.setCheckpointDir(value)
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for "
            "checkpoints and intermediate tables"
        )
    return value.rstrip("/")


def job_folder(spark: SparkSession, job: str, run: str | None = None) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/{job}/{run or uuid.uuid4().hex}"


def materialize(df):
    """Cut a DataFrame's lineage with a checkpoint in the shared folder. Spark
    deletes it once the result is no longer used, if the session sets
    ``spark.cleaner.referenceTracking.cleanCheckpoints``."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint(eager=True)

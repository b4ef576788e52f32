"""Catch up with new topic records without scoring all candles again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators.rescoring import rescored
from tickwise.operators.scoring import TreeModelScorer
from tickwise.plans.backfill import decoded_topic_once
from tickwise.plans.market import archive, run_upsert
from tickwise.session import job_folder
from tickwise.sources.sinks import overwrite_partitions
from tickwise.sources.tables import read_or_empty, read_table

FORECASTS = ("symbol string, interval_start long, change string, old_forecast double, new_forecast double, "
             "risk_signal string, run_id string")


def run_rescore(spark: SparkSession, tables_dir: str, output_dir: str, run_id: str) -> DataFrame:
    """Merge the topic into the candle archive and forecast what that changes.
    Under ``output_dir``, all of it replaced when ``run_id`` runs again:

    * ``forecasts``: new forecasts of new, revised and affected candles;
    * ``candles``: the merged table, a new snapshot that appears when complete;
    * ``quarantine``: unusable topic records with a reason.

    Returns the stored forecasts of the run.
    """
    out = output_dir.rstrip("/")
    rows = rescored(archive(spark, tables_dir), decoded_topic_once(spark, tables_dir),
                    TreeModelScorer(read_table(spark, tables_dir, "tree_nodes")))
    overwrite_partitions(rows.withColumn("run_id", F.lit(run_id)), f"{out}/forecasts", ["run_id"])
    run_upsert(spark, tables_dir, f"{out}/candles", f"{out}/quarantine", run_id)
    return read_or_empty(spark, f"{out}/forecasts", FORECASTS).where(F.col("run_id") == run_id).drop("run_id")


def rescore_changed_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Old and new forecast of every candle that the topic adds or revises, or
    whose features depend on one of those."""
    return run_rescore(spark, tables_dir, job_folder(spark, "rescore_changed_candles"), "run")

"""The whole system over landed feed frames, from raw messages to the dashboard."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import candles as C
from tickwise.plans.backfill import store_scored_candles, stored_results
from tickwise.plans.dashboard import Dashboard
from tickwise.plans.feed import run_collector
from tickwise.schemas import PREDICTION_COLUMNS
from tickwise.session import job_folder, materialize
from tickwise.sources.sinks import overwrite_partitions
from tickwise.sources.tables import read_table
from tickwise.sources.topic import published_records


def run_system(spark: SparkSession, tables_dir: str, output_dir: str, run_id: str, products: list[str] | None = None,
               now: dt.datetime | None = None) -> Dashboard:
    """Collect, score and report. Under ``output_dir``:

    * ``feed``: the candle topic, each closed candle published once, and the
      frames and trades that were set aside with their reason;
    * ``predictions.parquet``, ``batch_log.parquet``, ``run_metrics.parquet`` and
      ``history``: what scoring the landed topic gives, without earlier history;
    * ``quarantine``: topic records that cannot be used.

    A rerun under ``run_id`` publishes nothing new and replaces its results.
    Returns the dashboard over the stored tables.
    """
    out = output_dir.rstrip("/")
    run_collector(spark, tables_dir, f"{out}/feed", run_id, products)
    decoded = materialize(C.decode_candle_topic(published_records(spark, f"{out}/feed/topic")))
    store_scored_candles(C.versions(None, C.accepted_records(decoded)), read_table(spark, tables_dir, "tree_nodes"), out, run_id, now=now)
    overwrite_partitions(C.rejected_records(decoded).withColumn("run_id", F.lit(run_id)), f"{out}/quarantine", ["run_id"])
    return Dashboard(spark, out)


def feed_to_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole system over the landed frames, fill every dashboard panel
    and return the stored predictions."""
    folder = job_folder(spark, "feed_to_dashboard")
    for name, panel in run_system(spark, tables_dir, folder, "run").panels().items():
        panel.write.parquet(f"{folder}/panels/{name}")
    return stored_results(spark, folder, "predictions").select(*[c for c in PREDICTION_COLUMNS if c not in ("run_id", "batch_id")])

"""Reporting and run-health jobs over the scoring job's stored outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import metrics as MT
from tickwise.operators import reports as R
from tickwise.schemas import PREDICTIONS, RUN_METRICS
from tickwise.session import job_folder
from tickwise.sources.sinks import delete_path, overwrite_partitions
from tickwise.sources.tables import read_or_empty, read_table, table_path


def predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prediction sink; a missing table reads as empty."""
    return read_or_empty(spark, table_path(tables_dir, "predictions"), PREDICTIONS)


def run_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_or_empty(spark, table_path(tables_dir, "run_metrics"), RUN_METRICS)


def load_prediction_results(spark, tables_dir):
    """Stored predictions with text times parsed into UTC timestamps."""
    return R.load_results(predictions(spark, tables_dir))


def headline_kpis(spark, tables_dir):
    """Mean latency, forecast count and row count over all stored rows."""
    return R.headline_kpis(predictions(spark, tables_dir))


def prediction_batch_counts(spark, tables_dir):
    """Stored rows and non-null forecasts per run and batch."""
    return MT.prediction_batch_counts(predictions(spark, tables_dir))


def batch_count_reconciliation(spark, tables_dir):
    """Batch log against the prediction sink for every run and batch."""
    return MT.batch_count_reconciliation(read_table(spark, tables_dir, "batch_log"), predictions(spark, tables_dir))


def cumulative_latency_stats(spark, tables_dir):
    """Running mean and p95 of stored latencies per run and batch."""
    return MT.cumulative_latency_stats(predictions(spark, tables_dir))


def run_metrics_from_batch_log(spark, tables_dir):
    """The cumulative metrics row of every logged batch, rebuilt."""
    return MT.run_metrics_from_batch_log(read_table(spark, tables_dir, "batch_log"), predictions(spark, tables_dir))


def run_summary(spark, tables_dir):
    """Whole-run figures for each run of the scoring job."""
    return MT.run_summary(read_table(spark, tables_dir, "batch_log"), predictions(spark, tables_dir))


def approx_latency_quantiles(spark, tables_dir):
    """Latency median, p95 and p99 per symbol and UTC day."""
    return R.latency_quantiles(predictions(spark, tables_dir))


def dedupe_replayed_predictions(spark, tables_dir):
    """The prediction sink cleaned of replayed batches and double writes."""
    return R.dedupe_replayed(predictions(spark, tables_dir))


def daily_risk_mix(spark, tables_dir):
    """Per symbol and UTC day, scored candles in each risk band."""
    return R.daily_risk_mix(R.dedupe_replayed(predictions(spark, tables_dir)))


def latest_prediction_per_symbol(spark, tables_dir):
    """Each symbol's newest stored prediction."""
    return R.latest_prediction_per_symbol(predictions(spark, tables_dir))


def risk_board(spark, tables_dir):
    """Latest risk band per symbol, 'N/A' where it is missing."""
    return R.risk_board(predictions(spark, tables_dir))


def watchlist_forecasts(spark, tables_dir, watchlist=R.DEFAULT_WATCHLIST):
    """Latest forecast text of each watchlist symbol."""
    return R.watchlist_forecasts(spark, predictions(spark, tables_dir), watchlist)


def recent_predictions(spark, tables_dir, n: int = 20):
    """The newest stored predictions, ranked."""
    return R.recent_predictions(predictions(spark, tables_dir), n)


def recent_metrics(spark, tables_dir, n: int = 20):
    """The newest stored metrics rows, ranked."""
    return R.recent_metrics(run_metrics(spark, tables_dir), n)


def forecast_pivot(spark, tables_dir):
    """Forecast history by prediction time and symbol."""
    return R.forecast_pivot(predictions(spark, tables_dir))


def current_vs_forecast(spark, tables_dir):
    """Current and forecast volatility by prediction time."""
    return R.current_vs_forecast(predictions(spark, tables_dir))


def latency_series(spark, tables_dir):
    """Scoring latency by prediction time."""
    return R.latency_series(predictions(spark, tables_dir))


def system_metrics_series(spark, tables_dir):
    """Throughput, mean batch time and p95 latency by time."""
    return R.system_metrics_series(run_metrics(spark, tables_dir))


def rebanded_risk(spark, tables_dir, high: float = R.HIGH_THRESHOLD, medium: float = R.MEDIUM_THRESHOLD):
    """Stored forecasts re-banded with the given thresholds."""
    return R.rebanded_risk(predictions(spark, tables_dir), high, medium)


def risk_episodes(spark, tables_dir):
    """How long each symbol stayed in a risk band: spells with start, end and peak."""
    return R.risk_episodes(predictions(spark, tables_dir))


def rewrite_deduped_sink(spark: SparkSession, sink_path: str) -> int:
    """Clean a prediction sink partitioned by ``batch_id`` in place: only
    the batch partitions holding a repeated (batch_id, symbol, interval_start)
    are rewritten, each replaced as a whole at job commit. Returns how many
    partitions were rewritten."""
    sink = spark.read.schema(PREDICTIONS).parquet(sink_path)
    repeated = sink.groupBy("batch_id", "symbol", "interval_start").count().where(F.col("count") > 1).select(
        "batch_id").distinct()
    changed = sink.join(repeated, "batch_id", "left_semi")
    # Stage the cleaned rows first: the overwrite must not read the files it
    # is replacing.
    staging = job_folder(spark, "rewrite_deduped_sink")
    R.dedupe_replayed(changed).write.parquet(staging)
    cleaned = spark.read.schema(PREDICTIONS).parquet(staging)
    count = cleaned.select("batch_id").distinct().count()
    if count:
        overwrite_partitions(cleaned.select(*[c for c in PREDICTIONS.fieldNames() if c != "batch_id"], "batch_id"),
                             sink_path, ["batch_id"])
    delete_path(spark, staging)
    return count

"""Run-health metrics of the scoring job, rebuilt from what it stored.

The live job kept running lists in driver memory and wrote one cumulative
row per micro-batch. Here every figure is derived from the batch log and the
prediction sink as Spark aggregations keyed by run, so a restart or a replay
never corrupts them.

Percentiles are exact and interpolate linearly between sorted values at rank
q*(n-1), like numpy's default. Whole-run figures use ``exact_quantiles``
(bucket refinement, no group held in one task). Running figures per batch use
Spark's ``percentile`` over a window per run when a size check shows every run
is small, and the distributed exact search of ``running_quantiles`` otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.prefix import running_sums
from tickwise.operators.quantiles import exact_quantiles
from tickwise.operators.running_quantiles import running_quantile
from tickwise.sources.sinks import overwrite_partitions

P95 = 0.95


def distinct_latencies(predictions: DataFrame) -> DataFrame:
    """(run_id, batch_id, latency_seconds, freq) over distinct stored rows
    with a non-null latency; identical repeated rows count once."""
    return (
        predictions.dropDuplicates()
        .where(F.col("latency_seconds").isNotNull())
        .groupBy("run_id", "batch_id", "latency_seconds")
        .agg(F.count(F.lit(1)).alias("freq"))
    )


# Runs with at most this many distinct (batch, value) rows are summarised by a
# window over the run; larger ones by the distributed exact search.
MAX_WINDOW_VALUES = 1_000_000


def _running_stats(markers: DataFrame, values: DataFrame, value: str, prefix: str,
                   max_window_values: int = MAX_WINDOW_VALUES) -> DataFrame:
    """For each marker (run_id, batch_id, ...) the count, mean and p95 of
    ``value`` over value rows of the run with batch_id at or below its own.

    A window per run is the fast path but holds the run in one task, so it
    is used only after checking that every run is small enough; otherwise
    counts and sums come from blocked running sums and the p95 from the
    exact distributed search of ``running_quantiles``."""
    widest = values.groupBy("run_id").agg(F.count(F.lit(1)).alias("_n")).agg(F.max("_n")).first()[0] or 0
    if widest > max_window_values:
        return _running_stats_large(markers, values, value, prefix)
    tagged_vals = values.select(
        "run_id", "batch_id", F.col(value).alias("_x"), F.col("freq").alias("_w"), F.lit(False).alias("_marker"))
    tagged_marks = markers.select(
        "run_id", "batch_id", F.lit(None).cast("double").alias("_x"), F.lit(None).cast("long").alias("_w"),
        F.lit(True).alias("_marker"))
    so_far = Window.partitionBy("run_id").orderBy("batch_id").rangeBetween(Window.unboundedPreceding, 0)
    stacked = tagged_vals.unionByName(tagged_marks).withColumns({
        "_n": F.sum("_w").over(so_far),
        "_sum": F.sum(F.col("_x") * F.col("_w")).over(so_far),
        "_p95": F.percentile(F.col("_x"), F.lit(P95), F.col("_w")).over(so_far),
    })
    return stacked.where("_marker").select(
        "run_id", "batch_id",
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias(f"{prefix}_values"),
        F.coalesce(F.col("_sum") / F.col("_n"), F.lit(0.0)).alias(f"avg_{prefix}"),
        F.coalesce(F.col("_p95"), F.lit(0.0)).alias(f"p95_{prefix}"),
    )


def _running_stats_large(markers: DataFrame, values: DataFrame, value: str, prefix: str) -> DataFrame:
    stacked = values.select("run_id", "batch_id", F.col("freq").alias("_w"),
                            (F.col(value) * F.col("freq")).alias("_xw")).unionByName(
        markers.select("run_id", "batch_id", F.lit(0).cast("long").alias("_w"), F.lit(0.0).alias("_xw")))
    sums = running_sums(stacked, ["run_id"], "batch_id", {"_n": "_w", "_sum": "_xw"}).groupBy(
        "run_id", "batch_id").agg(F.max("_n").alias("_n"), F.max("_sum").alias("_sum"))
    p95 = running_quantile(values.select("run_id", "batch_id", F.col(value).alias("value"), "freq"),
                           markers.select("run_id", "batch_id").distinct(), P95)
    joined = markers.select("run_id", "batch_id").join(sums, ["run_id", "batch_id"], "left").join(
        p95.select("run_id", "batch_id", F.col("quantile").alias("_p95")), ["run_id", "batch_id"], "left")
    return joined.select(
        "run_id", "batch_id",
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias(f"{prefix}_values"),
        F.coalesce(F.col("_sum") / F.col("_n"), F.lit(0.0)).alias(f"avg_{prefix}"),
        F.coalesce(F.col("_p95"), F.lit(0.0)).alias(f"p95_{prefix}"),
    )


def cumulative_latency_stats(predictions: DataFrame) -> DataFrame:
    """Per stored (run, batch): running count, mean and p95 of latencies."""
    markers = predictions.select("run_id", "batch_id").distinct()
    stats = _running_stats(markers, distinct_latencies(predictions), "latency_seconds", "latency_seconds")
    return stats.select(
        "run_id", "batch_id",
        F.col("latency_seconds_values").alias("latency_values"),
        F.col("avg_latency_seconds"), F.col("p95_latency_seconds"),
    )


def run_metrics_from_batch_log(batch_log: DataFrame, predictions: DataFrame) -> DataFrame:
    """The live job's cumulative metrics row for every logged batch."""
    totals = running_sums(
        batch_log.withColumn("_one", F.lit(1)), ["run_id"], "batch_id",
        {"batch_count": "_one", "total_messages": "message_count", "total_predictions": "prediction_count"},
    )
    proc_values = batch_log.select(
        "run_id", "batch_id", "processing_time_ms", F.lit(1).cast("long").alias("freq"))
    proc = _running_stats(batch_log.select("run_id", "batch_id"), proc_values, "processing_time_ms", "processing_time_ms")
    lat = _running_stats(batch_log.select("run_id", "batch_id"), distinct_latencies(predictions),
                         "latency_seconds", "latency_seconds")
    joined = totals.join(proc, ["run_id", "batch_id"]).join(lat, ["run_id", "batch_id"])
    return joined.select(
        "run_id", "batch_id", "timestamp", "runtime_seconds",
        F.col("batch_count").cast("long"), F.col("total_messages").cast("long"),
        F.col("total_predictions").cast("long"),
        F.when(F.col("runtime_seconds") > 0, F.col("total_messages") / F.col("runtime_seconds"))
        .otherwise(F.lit(0.0)).alias("throughput_msg_per_sec"),
        "avg_processing_time_ms", "p95_processing_time_ms",
        "avg_latency_seconds", "p95_latency_seconds",
    )


def run_summary(batch_log: DataFrame, predictions: DataFrame) -> DataFrame:
    """Whole-run figures for each run in the batch log."""
    runs = batch_log.groupBy("run_id").agg(
        F.max("runtime_seconds").alias("runtime_seconds"),
        F.count(F.lit(1)).alias("batch_count"),
        F.sum("message_count").alias("total_messages"),
        F.sum("prediction_count").alias("total_predictions"),
        F.avg("processing_time_ms").alias("avg_processing_time_ms"),
    )
    proc_p95 = exact_quantiles(batch_log, ["run_id"], "processing_time_ms", {"p95_processing_time_ms": P95})
    lats = distinct_latencies(predictions)
    lat = lats.groupBy("run_id").agg(
        (F.sum(F.col("latency_seconds") * F.col("freq")) / F.sum("freq")).alias("avg_latency_seconds"))
    lat_p95 = exact_quantiles(lats, ["run_id"], "latency_seconds", {"p95_latency_seconds": P95}, weight="freq")
    out = runs.join(proc_p95, "run_id", "left").join(lat, "run_id", "left").join(lat_p95, "run_id", "left")
    return out.select(
        "run_id",
        F.coalesce("runtime_seconds", F.lit(0.0)).alias("runtime_seconds"),
        F.col("batch_count").cast("long"),
        F.coalesce("total_messages", F.lit(0)).cast("long").alias("total_messages"),
        F.coalesce("total_predictions", F.lit(0)).cast("long").alias("total_predictions"),
        F.when(F.col("runtime_seconds") > 0, F.col("total_messages") / F.col("runtime_seconds"))
        .otherwise(F.lit(0.0)).alias("throughput_msg_per_sec"),
        F.coalesce("avg_processing_time_ms", F.lit(0.0)).alias("avg_processing_time_ms"),
        F.coalesce("p95_processing_time_ms", F.lit(0.0)).alias("p95_processing_time_ms"),
        F.coalesce("avg_latency_seconds", F.lit(0.0)).alias("avg_latency_seconds"),
        F.coalesce("p95_latency_seconds", F.lit(0.0)).alias("p95_latency_seconds"),
    )


def prediction_batch_counts(predictions: DataFrame) -> DataFrame:
    """Stored rows and non-null forecasts per (run, batch); NaN counts as a
    forecast, as in the live job."""
    return predictions.groupBy("run_id", "batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("predicted_volatility_60min").alias("forecasts"),
    )


def batch_count_reconciliation(batch_log: DataFrame, predictions: DataFrame) -> DataFrame:
    """Logged against stored counts for every (run, batch) in either table."""
    stored = predictions.dropDuplicates().groupBy("run_id", "batch_id").agg(
        F.count(F.lit(1)).alias("stored_rows"),
        F.count("predicted_volatility_60min").alias("stored_forecasts"),
    )
    logged = batch_log.select(
        "run_id", "batch_id", F.col("message_count").alias("logged_rows"),
        F.col("prediction_count").alias("logged_forecasts"), F.lit(True).alias("_logged"))
    both = logged.join(stored, ["run_id", "batch_id"], "full")
    rows = F.coalesce("stored_rows", F.lit(0)).cast("long")
    forecasts = F.coalesce("stored_forecasts", F.lit(0)).cast("long")
    status = (
        F.when(F.col("_logged").isNull(), F.lit("not_logged"))
        .when(rows == 0, F.lit("missing_in_sink"))
        .when((F.col("logged_rows") == rows) & (F.col("logged_forecasts") == forecasts), F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return both.select(
        "run_id", "batch_id", "logged_rows", "logged_forecasts",
        rows.alias("stored_rows"), forecasts.alias("stored_forecasts"), status.alias("status"))


def write_run_metrics(metrics: DataFrame, path: str) -> None:
    """Store rebuilt metrics rows keyed by (run_id, batch_id): a rerun
    replaces the partitions it recomputes instead of appending copies."""
    overwrite_partitions(metrics, path, ["run_id", "batch_id"])

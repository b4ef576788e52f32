"""Batch recompute of the scoring job and forecast-accuracy jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.risk import risk_band
from tickwise.functions.times import format_result_time, parse_iso_time, seconds_between
from tickwise.operators import candles as C
from tickwise.operators.features import feature_table
from tickwise.operators.metrics import run_metrics_from_batch_log, write_run_metrics
from tickwise.operators.reports import stored_forecasts
from tickwise.operators.scoring import FORECAST, load_tree_ensembles, score_tree_models, score_with_models
from tickwise.plans.market import archive, archive_features, topic_decoded
from tickwise.plans.results import predictions as stored_predictions
from tickwise.schemas import BATCH_LOG, TABLE_SCHEMAS
from tickwise.session import materialize
from tickwise.sources.sinks import SnapshotStore, overwrite_partitions
from tickwise.sources.tables import read_table, table_path

HORIZON_ROWS = 60


def decoded_topic_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted topic records, decoded once: the feature plan reads its
    input in two branches, and JSON decoding is the costly step."""
    return materialize(C.accepted_records(topic_decoded(spark, tables_dir)))


def stored_results(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A result table of ``folder``, with its declared columns."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def scored_series(spark: SparkSession, tables_dir: str, keep_position: bool = False) -> DataFrame:
    """Archive merged with the topic, features and tree forecasts per key."""
    cands = C.versions(archive(spark, tables_dir), decoded_topic_once(spark, tables_dir))
    feats = feature_table(cands, keep_position=keep_position)
    return score_tree_models(feats, read_table(spark, tables_dir, "tree_nodes"))


def prediction_rows(scored: DataFrame, now: dt.datetime) -> DataFrame:
    """Decorate scored candles as prediction rows stamped with one scoring
    time for the whole run."""
    stamp = F.lit(now).cast("timestamp")
    market = parse_iso_time(F.col("timestamp"))
    return scored.select(
        stamp.alias("prediction_timestamp"),
        market.alias("market_timestamp"),
        "symbol", "interval_start", "close", "volume", FORECAST,
        F.col("realized_vol_60").alias("current_volatility"),
        F.col("realized_vol_5").alias("rolling_volatility_5"),
        F.col("realized_vol_22").alias("rolling_volatility_22"),
        "log_return",
        F.col("roc_5").alias("roc"),
        seconds_between(stamp, market).alias("latency_seconds"),
        risk_band(F.col(FORECAST)).alias("risk_signal"),
    )


def _now(now: dt.datetime | None) -> dt.datetime:
    """The scoring time with its zone; a time without one is UTC. Spark would
    read a bare time in the zone of the driver's machine."""
    now = now or dt.datetime.now(dt.timezone.utc)
    return now if now.tzinfo else now.replace(tzinfo=dt.timezone.utc)


def stored_form(rows: DataFrame) -> DataFrame:
    """Prediction rows as the sink keeps them: times as text in UTC."""
    return rows.withColumns({c: format_result_time(F.col(c)) for c in ("prediction_timestamp", "market_timestamp")})


def candle_backfill_predictions(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Prediction rows for every merged candle, as the live job would have
    written them, scored at one time ``now`` (UTC; default: the current time)."""
    return prediction_rows(scored_series(spark, tables_dir), _now(now))


def store_scored_candles(candidates: DataFrame, tree_nodes: DataFrame, output_dir: str, run_id: str, batch_id: int = 0,
                         now: dt.datetime | None = None, retained: int = C.DEFAULT_RETAINED) -> dict:
    """Score the series of ``candidates`` (see ``candles.versions``) as one batch
    and store what the live job would, under names that the reports read:

    * ``predictions.parquet``: rows under (run_id, batch_id), replaced on rerun;
    * ``history``: a new snapshot of the newest ``retained`` candles per symbol;
    * ``batch_log.parquet`` and ``run_metrics.parquet``: one row each, replaced on rerun.

    Returns how many rows and forecasts were written, counted by the write itself.
    """
    spark, out, started = candidates.sparkSession, output_dir.rstrip("/"), dt.datetime.now(dt.timezone.utc)
    batch = {"run_id": F.lit(run_id), "batch_id": F.lit(batch_id).cast("long")}
    rows = stored_form(prediction_rows(score_tree_models(feature_table(candidates), tree_nodes), _now(now)))
    written = Observation()
    overwrite_partitions(
        rows.withColumns(batch).observe(written, F.count(F.lit(1)).alias("message_count"), F.count(FORECAST).alias("prediction_count")),
        table_path(out, "predictions"), list(batch))
    merged = C.latest_versions(candidates)
    SnapshotStore(spark, f"{out}/history").write(C.retain_recent(merged, retained).select(*C.CANDLE_COLUMNS))
    ended, counts = dt.datetime.now(dt.timezone.utc), written.get
    elapsed_ms = (ended - started).total_seconds() * 1000.0
    log = spark.createDataFrame([(run_id, batch_id, ended, elapsed_ms / 1000.0, counts["message_count"],
                                  counts["prediction_count"], elapsed_ms)], BATCH_LOG)
    overwrite_partitions(log, table_path(out, "batch_log"), list(batch))
    mine = (F.col("run_id") == run_id) & (F.col("batch_id") <= batch_id)
    metrics = run_metrics_from_batch_log(stored_results(spark, out, "batch_log").where(mine),
                                         stored_results(spark, out, "predictions").where(mine)).where(F.col("batch_id") == batch_id)
    write_run_metrics(metrics.withColumn("timestamp", F.date_format("timestamp", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")),
                      table_path(out, "run_metrics"))
    return counts


def run_backfill(spark: SparkSession, tables_dir: str, output_dir: str, run_id: str, batch_id: int = 0,
                 now: dt.datetime | None = None, retained: int = C.DEFAULT_RETAINED) -> dict:
    """Score every merged candle and store the results under ``output_dir``
    (see ``store_scored_candles``), with unusable topic records and a reason in
    ``quarantine``."""
    decoded = materialize(topic_decoded(spark, tables_dir))
    counts = store_scored_candles(
        C.versions(archive(spark, tables_dir), C.accepted_records(decoded)), read_table(spark, tables_dir, "tree_nodes"),
        output_dir, run_id, batch_id, now, retained)
    overwrite_partitions(
        C.rejected_records(decoded).withColumns({"run_id": F.lit(run_id), "batch_id": F.lit(batch_id).cast("long")}),
        f"{output_dir.rstrip('/')}/quarantine", ["run_id", "batch_id"])
    return counts


def forecast_vs_realized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored forecast against the 60-candle volatility realised 60
    candles later in the merged series.

    Rows 60 apart are paired by an equi-join on (symbol, position) rather
    than a lead over the whole symbol."""
    cands = C.versions(archive(spark, tables_dir), decoded_topic_once(spark, tables_dir))
    series = feature_table(cands, keep_position=True).select(
        "symbol", "interval_start", "series_pos", "realized_vol_60")
    later = series.select("symbol", (F.col("series_pos") - HORIZON_ROWS).alias("series_pos"),
                          F.col("realized_vol_60").alias("realized"))
    realized = series.join(later, ["symbol", "series_pos"]).where(F.col("realized").isNotNull()).select(
        "symbol", "interval_start", "realized")
    both = stored_forecasts(stored_predictions(spark, tables_dir)).join(realized, ["symbol", "interval_start"])
    error = F.col("forecast") - F.col("realized")
    return both.select("symbol", "interval_start", "forecast", "realized",
                       error.alias("error"), F.abs(error).alias("abs_error"))


def forecast_error_by_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: MAE, bias, RMSE and hit rate of HIGH calls."""
    rows = forecast_vs_realized(spark, tables_dir)
    return rows.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("abs_error").alias("mae"),
        F.avg("error").alias("bias"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"),
        F.count(F.when(F.col("forecast") > 0.02, 1)).alias("high_calls"),
        F.count(F.when((F.col("forecast") > 0.02) & (F.col("realized") > 0.02), 1)).alias("high_hits"),
    )


def score_with_model_objects(spark: SparkSession, tables_dir: str, models: dict | None = None) -> DataFrame:
    """Score archive feature rows with fitted per-symbol model objects (any
    object with ``predict(float32 matrix) -> sequence``). Without ``models``
    the symbols' tree ensembles are loaded as such objects."""
    if models is None:
        models = load_tree_ensembles(read_table(spark, tables_dir, "tree_nodes"))
    scored = score_with_models(archive_features(spark, tables_dir), models)
    return scored.select("symbol", "interval_start", FORECAST)

"""Dashboard queries over the prediction sink and the metrics table, as lazy
DataFrames. Stored text times are parsed once into UTC timestamps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.functions.risk import HIGH_THRESHOLD, MEDIUM_THRESHOLD, risk_band, usable
from tickwise.functions.times import epoch_day, parse_iso_time, parse_result_time, utc_date

FORECAST = "predicted_volatility_60min"
NOT_AVAILABLE = "N/A"
# Symbols on the dashboard's headline tiles when no watchlist is given.
DEFAULT_WATCHLIST = ("BTC-USD", "ETH-USD")


def with_times(predictions: DataFrame) -> DataFrame:
    """Add ``prediction_time`` and ``market_time`` parsed from the stored text."""
    return predictions.withColumns({
        "prediction_time": parse_result_time(F.col("prediction_timestamp")),
        "market_time": parse_result_time(F.col("market_timestamp")),
    })


def load_results(predictions: DataFrame) -> DataFrame:
    """Stored predictions with their text times parsed; rows as stored."""
    return with_times(predictions).select(
        "run_id", "batch_id", "prediction_time", "market_time", "symbol", "interval_start", "close", "volume",
        FORECAST, "current_volatility", "rolling_volatility_5", "rolling_volatility_22",
        "log_return", "roc", "latency_seconds", "risk_signal")


def _latest_order() -> Column:
    # Struct comparison puts nulls first, so max() treats a null time as oldest.
    return F.struct("prediction_time", "interval_start", "market_timestamp", "run_id")


def latest_per_symbol(predictions: DataFrame, columns: list[str]) -> DataFrame:
    """Each symbol's newest stored row (by prediction time, then minute,
    market time text and run id), as one partial aggregation per symbol."""
    timed = with_times(predictions)
    picked = timed.groupBy("symbol").agg(
        F.max_by(F.struct(*columns), _latest_order()).alias("_row"))
    return picked.select("symbol", *[F.col(f"_row.{c}").alias(c) for c in columns])


def latest_prediction_per_symbol(predictions: DataFrame) -> DataFrame:
    return latest_per_symbol(predictions, [
        "prediction_time", "interval_start", "close", FORECAST, "current_volatility",
        "latency_seconds", "risk_signal"])


def risk_board(predictions: DataFrame) -> DataFrame:
    latest = latest_per_symbol(predictions, ["risk_signal"])
    return latest.select("symbol", F.coalesce("risk_signal", F.lit(NOT_AVAILABLE)).alias("risk_signal"))


def five_decimals(x: Column) -> Column:
    """Fixed-point text with exactly five decimals, rounded to nearest
    (ties to even) on the decimal value of the double."""
    dec = x.try_cast("decimal(38,18)")
    return F.bround(dec, 5).cast("decimal(38,5)").cast("string")


def watchlist_forecasts(spark: SparkSession, predictions: DataFrame, watchlist=DEFAULT_WATCHLIST) -> DataFrame:
    """Latest forecast text for each watchlist symbol, or 'N/A'."""
    wanted = spark.createDataFrame([(s,) for s in dict.fromkeys(watchlist)], "symbol string")
    latest = latest_per_symbol(predictions, [FORECAST])
    joined = wanted.join(latest, "symbol", "left")
    text = F.when(usable(F.col(FORECAST)), five_decimals(F.col(FORECAST))).otherwise(F.lit(NOT_AVAILABLE))
    return joined.select("symbol", text.alias("forecast_text"))


def headline_kpis(predictions: DataFrame) -> DataFrame:
    """Mean latency, forecast count and row count over all stored rows."""
    lat = F.col("latency_seconds")
    return predictions.agg(
        F.avg(F.when(usable(lat), lat)).alias("avg_latency_seconds"),
        F.count(F.when(usable(F.col(FORECAST)), 1)).alias("forecast_count"),
        F.count(F.lit(1)).alias("rows"),
    )


def recent_predictions(predictions: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` newest stored rows, ranked from 1 (a global top-k: each
    partition forwards at most ``n`` rows)."""
    order = [F.col("prediction_time").desc_nulls_last(), F.col("interval_start").desc(),
             F.col("symbol").asc(), F.col("run_id").desc(), F.col("batch_id").desc(),
             F.col("market_timestamp").desc(), F.col("latency_seconds").desc()]
    top = with_times(predictions).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "prediction_time", "symbol", "interval_start", FORECAST, "risk_signal", "latency_seconds")


def recent_metrics(metrics: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` newest metrics rows by their ISO time, ranked from 1."""
    timed = metrics.withColumn("time", parse_iso_time(F.col("timestamp")))
    order = [F.col("time").desc_nulls_last(), F.col("batch_id").desc(), F.col("runtime_seconds").desc(),
             F.col("total_messages").desc()]
    top = timed.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "time", "batch_id", "runtime_seconds", "total_messages", "total_predictions",
        "throughput_msg_per_sec", "avg_processing_time_ms", "p95_latency_seconds")


def forecast_pivot(predictions: DataFrame) -> DataFrame:
    """Forecast per (prediction time, symbol): the long form of the
    dashboard's symbol-by-time pivot."""
    rows = with_times(predictions).where(F.col("prediction_time").isNotNull() & usable(F.col(FORECAST)))
    return rows.groupBy("prediction_time", "symbol").agg(
        F.max_by(FORECAST, F.struct("interval_start", "run_id", "batch_id")).alias("forecast"))


def current_vs_forecast(predictions: DataFrame) -> DataFrame:
    rows = with_times(predictions).where(F.col("prediction_time").isNotNull())
    return rows.select("prediction_time", "symbol", "interval_start", "current_volatility", FORECAST)


def latency_series(predictions: DataFrame) -> DataFrame:
    rows = with_times(predictions).where(
        F.col("prediction_time").isNotNull() & F.col("latency_seconds").isNotNull())
    return rows.select("prediction_time", "symbol", "interval_start", "latency_seconds")


def system_metrics_series(metrics: DataFrame) -> DataFrame:
    """Throughput, mean batch time and p95 latency by time; a metric column
    absent from the stored table reads as null through the declared schema."""
    timed = metrics.withColumn("time", parse_iso_time(F.col("timestamp"))).where(F.col("time").isNotNull())
    return timed.select("time", "batch_id", "throughput_msg_per_sec", "avg_processing_time_ms",
                        "p95_latency_seconds")


def rebanded_risk(predictions: DataFrame, high: float = HIGH_THRESHOLD, medium: float = MEDIUM_THRESHOLD) -> DataFrame:
    """Bands recomputed with the given thresholds, and whether they changed."""
    band = risk_band(F.col(FORECAST), high, medium)
    return predictions.select(
        "run_id", "batch_id", "symbol", "interval_start", FORECAST,
        band.alias("risk_signal"), F.col("risk_signal").alias("stored_risk"),
        (~band.eqNullSafe(F.col("risk_signal"))).alias("changed"))


def dedupe_replayed(predictions: DataFrame) -> DataFrame:
    """One row per (batch_id, symbol, interval_start): the latest prediction
    time (null oldest), then the greater run_id and market_timestamp text."""
    timed = predictions.withColumn("_pt", parse_result_time(F.col("prediction_timestamp")))
    w = Window.partitionBy("batch_id", "symbol", "interval_start").orderBy(
        F.col("_pt").desc_nulls_last(), F.col("run_id").desc_nulls_last(),
        F.col("market_timestamp").desc_nulls_last())
    cols = [c for c in predictions.columns]
    return timed.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).select(*cols)


def daily_risk_mix(deduped: DataFrame) -> DataFrame:
    """Per symbol and UTC day, scored candles per risk band."""
    band = F.col("risk_signal")
    return deduped.withColumn("day", utc_date(F.col("interval_start"))).groupBy("symbol", "day").agg(
        F.count(F.when(band == "HIGH", 1)).alias("high"),
        F.count(F.when(band == "MEDIUM", 1)).alias("medium"),
        F.count(F.when(band == "LOW", 1)).alias("low"),
        F.count(F.when(band.isNull(), 1)).alias("unscored"),
    )


def latency_quantiles(predictions: DataFrame) -> DataFrame:
    """Median, p95 and p99 latency per symbol and UTC day of the candle.

    Groups are one symbol-day of one-minute candles, so the exact
    interpolated percentile is affordable and is used."""
    lat = F.col("latency_seconds")
    vals = predictions.dropDuplicates().where(
        lat.isNotNull() & ~F.isnan(lat) & (F.abs(lat) < F.lit(float("inf"))))
    q = vals.withColumn("day", utc_date(F.col("interval_start"))).groupBy("symbol", "day").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile("latency_seconds", F.array(F.lit(0.5), F.lit(0.95), F.lit(0.99))).alias("_q"))
    return q.select("symbol", "day", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                    F.col("_q")[2].alias("p99"))


def stored_forecasts(predictions: DataFrame) -> DataFrame:
    """One ``forecast`` per (symbol, interval_start): the usable one of the
    newest prediction time, then batch, run and value."""
    order = F.struct(parse_result_time(F.col("prediction_timestamp")), "batch_id", "run_id", FORECAST)
    return predictions.where(usable(F.col(FORECAST))).groupBy("symbol", "interval_start").agg(
        F.max_by(FORECAST, order).alias("forecast"))


def risk_episodes(predictions: DataFrame) -> DataFrame:
    """Unbroken spells of one risk band in each symbol's forecasts, with their
    ends, length, peak and the band before. Forecasts without a symbol or minute
    are left out; missing minutes do not end a spell.

    Spells are found per UTC day, then those that go on over midnight are joined
    through a table of one row per symbol and day, so that no task holds a
    symbol's whole history."""
    in_day = Window.partitionBy("symbol", "_day").orderBy("interval_start")
    banded = stored_forecasts(predictions).where("symbol is not null and interval_start is not null").select(
        "*", risk_band(F.col("forecast")).alias("risk_signal"), epoch_day(F.col("interval_start")).alias("_day"))
    rows = banded.withColumn("_before", F.lag("risk_signal").over(in_day)).withColumn(
        "_spell", F.sum(F.when(F.col("_before") == F.col("risk_signal"), 0).otherwise(1)).over(in_day))
    spells = rows.groupBy("symbol", "_day", "_spell").agg(
        F.min("risk_signal").alias("risk_signal"), F.min_by("_before", "interval_start").alias("_before"),
        F.min("interval_start").alias("first_interval"), F.max("interval_start").alias("last_interval"),
        F.count(F.lit(1)).alias("forecasts"), F.max("forecast").alias("peak_forecast"))
    by_day = Window.partitionBy("symbol").orderBy("_day")
    days = spells.groupBy("symbol", "_day").agg(
        F.min_by("risk_signal", "_spell").alias("_first"), F.max_by("risk_signal", "_spell").alias("_last"),
        F.max("_spell").alias("_n")).withColumn("_carried", F.lag("_last").over(by_day)).withColumn(
        "_joined", F.when(F.col("_carried") == F.col("_first"), 1).otherwise(0))
    # Numbers of a symbol's spells go on from day to day; a joined one keeps its number.
    new = F.col("_n") - F.col("_joined")
    numbered = days.select("symbol", "_day", "_carried", (F.sum(new).over(by_day) - F.col("_n")).alias("_offset"))
    return spells.join(numbered, ["symbol", "_day"]).groupBy(
        "symbol", (F.col("_offset") + F.col("_spell")).alias("_episode")).agg(
        F.min("risk_signal").alias("risk_signal"), F.min("first_interval").alias("first_interval"),
        F.max("last_interval").alias("last_interval"), F.sum("forecasts").alias("forecasts"),
        F.max("peak_forecast").alias("peak_forecast"),
        F.min_by(F.coalesce("_before", "_carried"), "first_interval").alias("previous_band")).drop("_episode")

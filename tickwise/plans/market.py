"""Candle, feature and model jobs over the landed market tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.risk import risk_band
from tickwise.operators import candles as C
from tickwise.operators.features import complete_features, feature_table, series_tail
from tickwise.operators.scoring import FORECAST, score_tree_models
from tickwise.schemas import FEATURE_COLUMNS, TRADES
from tickwise.session import job_folder, materialize
from tickwise.sources.sinks import SnapshotStore, overwrite_partitions
from tickwise.sources.tables import read_table
from tickwise.sources.topic import DEFAULT_TOPIC, publish_records, published_records

# Symbols kept by select_product_trades when no list is given.
DEFAULT_PRODUCT_LIST = "QZR-USD, VLM-EUR"


# ------------------------------------------------------------------- inputs

def archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "candles")


def topic_decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.decode_candle_topic(read_table(spark, tables_dir, "candle_topic"))


def topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted records of the candle topic."""
    return C.accepted_records(topic_decoded(spark, tables_dir))


TRADE_FIELDS = ["seq", "symbol", "trade_time", "price", "size"]


def unique_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades with stored copies (same ``seq``) collapsed. Copies are whole
    identical rows, so a distinct over the columns candles need is the same
    as keeping one row per seq -- and plans as a hash aggregate over only
    those columns."""
    return read_table(spark, tables_dir, "trades").select(*TRADE_FIELDS).distinct()


def archive_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature table of the archive series (latest revision per key)."""
    return feature_table(C.versions(archive(spark, tables_dir), None))


def merged_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature table of the archive merged with the topic."""
    return feature_table(C.versions(archive(spark, tables_dir), topic_records(spark, tables_dir)))


# ------------------------------------------------------------- feature jobs

def candle_log_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Previous close and one-minute log return of every archive candle."""
    return archive_features(spark, tables_dir).select(
        "symbol", "interval_start", "close", "prev_close", "log_return")


def realized_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample standard deviation of log returns over 5, 22 and 60 candles."""
    return archive_features(spark, tables_dir).select(
        "symbol", "interval_start", "realized_vol_5", "realized_vol_22", "realized_vol_60")


def lagged_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 60-candle volatility as it stood one and five candles earlier."""
    return archive_features(spark, tables_dir).select(
        "symbol", "interval_start", "lag_1_vol", "lag_5_vol")


def rolling_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean volume over the last five candles of the symbol."""
    return archive_features(spark, tables_dir).select(
        "symbol", "interval_start", "volume_rolling_mean")


def rate_of_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fractional change of the close against 5 and 22 candles earlier."""
    return archive_features(spark, tables_dir).select("symbol", "interval_start", "roc_5", "roc_22")


def candle_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of missing minutes in each symbol's archive series. Rolling
    windows count candles, so a gap stretches what "the last 60 candles"
    covers in time; this lists where that happens."""
    feats = archive_features(spark, tables_dir)
    gap = ((F.col("interval_start") - F.col("prev_interval_start")) / 60).cast("long") - 1
    return feats.where(F.col("prev_interval_start").isNotNull() & (gap > 0)).select(
        "symbol",
        (F.col("prev_interval_start") + 60).alias("gap_start"),
        (F.col("interval_start") - 60).alias("gap_end"),
        gap.alias("missing_minutes"),
    )


def candle_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight model inputs per archive candle, in model order."""
    return archive_features(spark, tables_dir).select(
        "symbol", "interval_start", "log_return", *FEATURE_COLUMNS)


def scoreable_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: series rows, rows with all eight features, first such row."""
    feats = archive_features(spark, tables_dir).withColumn("_ok", complete_features())
    return feats.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("candles"),
        F.count(F.when(F.col("_ok"), 1)).alias("scoreable"),
        F.min(F.when(F.col("_ok"), F.col("interval_start"))).alias("first_scoreable"),
    )


def tree_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """60-minute volatility forecast of every archive candle from its
    symbol's boosted trees."""
    scored = score_tree_models(archive_features(spark, tables_dir), read_table(spark, tables_dir, "tree_nodes"))
    return scored.select("symbol", "interval_start", FORECAST)


# -------------------------------------------------------------- trade bars

def trade_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute OHLCV candles per symbol from the trades table."""
    return C.ohlcv(unique_trades(spark, tables_dir), 60)


def hourly_trade_candles(spark: SparkSession, tables_dir: str, width_seconds: int = 3600) -> DataFrame:
    """OHLCV bars of ``width_seconds`` (a divisor of a day) per symbol."""
    if width_seconds <= 0 or 86400 % width_seconds:
        raise ValueError("width_seconds must divide 86400")
    return C.ohlcv(unique_trades(spark, tables_dir), width_seconds)


def parse_product_list(products: str) -> list[str]:
    """'A-USD, B-EUR' -> ['A-USD', 'B-EUR']: split on commas, trim, drop empties."""
    return [p.strip() for p in (products or "").split(",") if p.strip()]


def select_product_trades(spark: SparkSession, tables_dir: str, products: str = DEFAULT_PRODUCT_LIST) -> DataFrame:
    """Trades of the configured products only (exact, case-sensitive match).
    A literal IN list is pushed into the Parquet scan."""
    wanted = parse_product_list(products)
    trades = read_table(spark, tables_dir, "trades")
    if not wanted:
        return spark.createDataFrame([], TRADES)
    return trades.where(F.col("symbol").isin(wanted))


def latest_symbol_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's latest forecast and risk band, from raw trades through
    one-minute candles, rolling features and the symbol's tree model."""
    # Candles are far smaller than trades: materialize them once rather than
    # aggregate the trades again for each branch of the feature plan.
    bars = materialize(trade_candles(spark, tables_dir))
    series = C.candle_records(bars, "trades", F.lit(None).cast("timestamp"))
    # Only the newest row per symbol is reported: window and score just the
    # tail of each series that row depends on, and count the keys per day.
    # Bars are one row per (symbol, minute), so keys count as rows.
    tail, totals = series_tail(C.versions(series, None), keys_unique=True)
    scored = score_tree_models(feature_table(tail), read_table(spark, tables_dir, "tree_nodes"))
    latest = scored.groupBy("symbol").agg(
        F.max_by(F.struct("interval_start", "close", FORECAST), F.col("interval_start")).alias("_last"),
    ).join(totals.withColumnRenamed("series_rows", "candles"), "symbol")
    return latest.select(
        "symbol",
        F.col("_last.interval_start").alias("interval_start"),
        F.col("_last.close").alias("close"),
        F.col(f"_last.{FORECAST}").alias(FORECAST),
        risk_band(F.col(f"_last.{FORECAST}")).alias("risk_signal"),
        "candles",
    )


# ------------------------------------------------------------ revisions

def upsert_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive merged with the topic; each key keeps its latest revision."""
    return C.upsert_candles(archive(spark, tables_dir), topic_records(spark, tables_dir))


def history_snapshot_update(spark: SparkSession, tables_dir: str, n: int = C.DEFAULT_RETAINED) -> DataFrame:
    """Stored history merged with a topic batch, newest ``n`` per symbol."""
    return C.retain_recent(upsert_candles(spark, tables_dir), n).select(*C.CANDLE_COLUMNS)


def features_for_new_batch(spark: SparkSession, tables_dir: str, n: int = C.DEFAULT_RETAINED) -> DataFrame:
    """Features of the topic batch's keys only, computed over the bounded
    history (newest ``n`` archive candles per symbol) plus the batch."""
    history = C.retain_recent(C.dedupe_archive(archive(spark, tables_dir)), n)
    # The batch feeds three branches (candidates, per-day counts, its keys):
    # decode it once.
    batch = materialize(topic_records(spark, tables_dir))
    feats = feature_table(C.versions(history, batch))
    keys = batch.select("symbol", "interval_start").where(
        F.col("symbol").isNotNull() & F.col("interval_start").isNotNull())
    return feats.join(keys, ["symbol", "interval_start"], "left_semi").select(
        "symbol", "interval_start", "log_return", *FEATURE_COLUMNS)


def decode_candle_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed candle rows of the usable topic records."""
    return topic_records(spark, tables_dir).select(
        "partition", "offset", *C.CANDLE_COLUMNS, "emit_time")


def encode_candle_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive candles as topic records (UTF-8 symbol key, JSON value)."""
    return C.encode_candle_records(archive(spark, tables_dir))


def invalid_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive rows breaking a candle rule, with the rules they break."""
    return C.invalid_candles(archive(spark, tables_dir))


def candle_revision_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys with two or more distinct versions: how many, and whether the
    winning version shrank the volume, as a late partial candle does.

    The winner is picked over every row (a topic copy of a tuple can win
    where its archive copy would not); versions are distinct value tuples,
    nulls equal. One shuffle by key serves the whole aggregation."""
    cands = C.versions(archive(spark, tables_dir), topic_records(spark, tables_dir))
    tuple_cols = ["timestamp", "open", "high", "low", "close", "volume"]
    order = F.struct(*[
        F.col(c) for c in ("_emit", "_src", "_part", "_off", "close", "volume", "open", "high", "low",
                           "source", "granularity", "timestamp")])
    audit = cands.groupBy("symbol", "interval_start").agg(
        F.count_distinct(F.struct(*tuple_cols)).alias("versions"),
        F.max_by(F.struct("timestamp", "volume"), order).alias("_win"),
        F.max("volume").alias("max_volume"),
    ).where(F.col("versions") >= 2)
    return audit.select(
        "symbol", "interval_start", "versions",
        F.col("_win.timestamp").alias("latest_timestamp"),
        F.col("_win.volume").alias("latest_volume"),
        "max_volume",
        (F.col("_win.volume") < F.col("max_volume")).alias("shrank"),
    )


def model_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which symbols have candles, a model, or both."""
    keys = archive(spark, tables_dir).select("symbol", "interval_start").unionByName(
        topic_records(spark, tables_dir).select("symbol", "interval_start")
    ).where(F.col("symbol").isNotNull())
    candle_keys = keys.groupBy("symbol").agg(F.count_distinct("interval_start").alias("candle_keys"))
    trees = read_table(spark, tables_dir, "tree_nodes").groupBy("symbol").agg(
        F.count_distinct("tree_id").alias("trees"))
    joined = candle_keys.join(trees, "symbol", "full")
    return joined.select(
        "symbol",
        F.coalesce("candle_keys", F.lit(0)).cast("long").alias("candle_keys"),
        F.coalesce("trees", F.lit(0)).cast("long").alias("trees"),
        (F.coalesce("trees", F.lit(0)) > 0).alias("has_model"),
    )


# -------------------------------------------------------------- runners
# Jobs above return DataFrames; these perform the matching writes. Every
# write either creates a new snapshot or replaces exactly its own partitions.

def run_topic_decode(spark: SparkSession, tables_dir: str, output_dir: str, run_id: str) -> None:
    """Decoded records and the quarantine of unusable ones, under ``run_id``."""
    decoded = topic_decoded(spark, tables_dir).persist()
    out = output_dir.rstrip("/")
    overwrite_partitions(C.accepted_records(decoded).withColumn("run_id", F.lit(run_id)), f"{out}/records", ["run_id"])
    overwrite_partitions(C.rejected_records(decoded).withColumn("run_id", F.lit(run_id)), f"{out}/quarantine", ["run_id"])
    decoded.unpersist()


def run_upsert(spark: SparkSession, tables_dir: str, table_base: str, quarantine_path: str, run_id: str) -> str:
    """Write the merged candle table as a new snapshot (readers keep the
    previous one until it commits) and quarantine unusable topic records."""
    decoded = topic_decoded(spark, tables_dir).persist()
    merged = C.upsert_candles(archive(spark, tables_dir), C.accepted_records(decoded))
    path = SnapshotStore(spark, table_base).write(merged)
    overwrite_partitions(C.rejected_records(decoded).withColumn("run_id", F.lit(run_id)), quarantine_path, ["run_id"])
    decoded.unpersist()
    return path


def run_history_update(spark: SparkSession, tables_dir: str, history_base: str,
                       n: int = C.DEFAULT_RETAINED, keep: int = 2) -> str:
    """Merge the topic batch into the newest committed history snapshot (the
    archive when there is none), keep the newest ``n`` per symbol, write a
    new snapshot, and only then prune older snapshots this run wrote."""
    store = SnapshotStore(spark, history_base)
    current = store.latest_path()
    history = spark.read.schema(C.CANDLES).parquet(current) if current else archive(spark, tables_dir)
    merged = C.retain_recent(C.upsert_candles(history, topic_records(spark, tables_dir)), n)
    path = store.write(merged.select(*C.CANDLE_COLUMNS))
    store.prune(keep)
    return path


def run_candle_validation(spark: SparkSession, tables_dir: str, quarantine_path: str, run_id: str) -> None:
    """Write every archive row breaking a candle rule, with its problems."""
    overwrite_partitions(C.invalid_candles(archive(spark, tables_dir)).withColumn("run_id", F.lit(run_id)),
                         quarantine_path, ["run_id"])


def publish_archive(spark: SparkSession, tables_dir: str, folder: str, run_id: str, **options) -> None:
    """Publish archived candles to the candle topic once under ``run_id``, keyed
    by symbol (``options``: see ``publish_records``)."""
    publish_records(C.encode_candle_records(archive(spark, tables_dir)), folder, run_id, **options)


def run_reseed(spark: SparkSession, tables_dir: str, folder: str, run_id: str, **options) -> None:
    """Publish every candle of the merged series once under ``run_id``, so that
    the live job can start from an empty topic."""
    series = upsert_candles(spark, tables_dir)
    numbers = {c: F.when(F.abs(F.col(c)) < float("inf"), F.col(c)) for c in C.VALUE_COLUMNS}
    publish_records(C.encode_candle_records(series.withColumns(numbers)), folder, run_id, **options)


def reseed_candle_topic(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC, partitions: int = 1) -> DataFrame:
    """Rebuild a lost candle topic from all stored candles and read it back."""
    folder = job_folder(spark, "reseed_candle_topic")
    run_reseed(spark, tables_dir, folder, "reseed", topic=topic, partitions=partitions)
    candle = F.from_json(F.col("value").cast("string"), "symbol string, interval_start long")
    return published_records(spark, folder).withColumns({
        "symbol": candle.getField("symbol"), "interval_start": candle.getField("interval_start")})

"""Collector jobs over landed feed frames: decode trades, read heartbeat
clocks, quarantine bad input, build closed candles and repair late trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import candles as C
from tickwise.operators import feed as FD
from tickwise.sources.sinks import overwrite_partitions
from tickwise.session import materialize as materialize_df
from tickwise.sources.tables import read_table
from tickwise.sources.topic import publish_records, published_records

FEED_SOURCE = "tradefeed-ws"


class FeedView:
    """The landed frames decoded once per job: classified frames, typed
    trade elements and heartbeat clocks. Stored copies of a frame are removed
    after decoding, so no shuffle carries raw text.

    Jobs that use the decoded pieces in several branches pass
    ``materialize=True``: JSON parsing is the costly step, so the pieces are
    written once (without the raw text) instead of parsed per branch."""

    def __init__(self, spark: SparkSession, tables_dir: str, materialize: bool = False):
        frames = FD.classify_frames(read_table(spark, tables_dir, "feed_frames"))
        self.elements = FD.trade_elements(frames).dropDuplicates(["frame_offset", "event_pos", "trade_pos"])
        self.clocks = FD.heartbeat_clock(frames).dropDuplicates(["frame_offset"])
        self.frames = frames.select("frame_offset", "received_at", "channel").dropDuplicates(["frame_offset"])
        if materialize:
            self.frames = materialize_df(self.frames)
            self.elements = materialize_df(self.elements)
            self.clocks = materialize_df(self.clocks)

    @property
    def accepted(self) -> DataFrame:
        return FD.accepted_trades(self.elements)


def decode_feed_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per accepted trade element, with its arrival position."""
    return FeedView(spark, tables_dir).accepted.select(*FD.TRADE_COLUMNS)


def parse_heartbeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clock of each heartbeat frame as a UTC timestamp and its minute."""
    return FeedView(spark, tables_dir).clocks.select("frame_offset", "heartbeat_time", "minute_start")


def quarantine_bad_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames that cannot be used fully, with a reason."""
    view = FeedView(spark, tables_dir, materialize=True)
    return FD.frame_problems(view.frames, view.elements, view.clocks)


def rejected_trade_elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade elements that were set aside, with the reason."""
    view = FeedView(spark, tables_dir)
    return view.elements.where(F.col("reason").isNotNull()).select(
        "frame_offset", "event_pos", "trade_pos", "reason")


def closed_feed_candles(view: FeedView, products: list[str] | None = None, count_column: str | None = None) -> DataFrame:
    """OHLCV per symbol and minute over accepted trades, for minutes strictly
    before the minute of the latest heartbeat clock among all frames."""
    trades = view.accepted
    if products is not None:
        trades = trades.where(F.col("symbol").isin(products)) if products else trades.limit(0)
    bars = C.ohlcv(trades, 60, order_by=FD.TRADE_ORDER, count_column=count_column)
    latest_beat = view.clocks.agg(F.max("minute_start")).scalar()
    return bars.where(F.col("interval_start") < latest_beat)


def feed_to_candle_topic(spark: SparkSession, tables_dir: str, products: list[str] | None = None) -> DataFrame:
    """Closed one-minute candles built from the feed, as published records
    (without the emit-time stamp, which is added at publication)."""
    bars = closed_feed_candles(FeedView(spark, tables_dir), products)
    return bars.select(
        "symbol", "interval_start", *C.VALUE_COLUMNS,
        F.lit(FEED_SOURCE).alias("source"), F.lit("1m").alias("granularity"))


def late_trade_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys touched by trades that arrived after a heartbeat closed their
    minute, with candles recomputed over all of the key's trades. The late
    counts ride along in the same aggregation as the candle values."""
    view = FeedView(spark, tables_dir, materialize=True)
    flagged = FD.flag_late(view.accepted, view.clocks)
    late = F.col("late")
    bars = C.ohlcv(flagged, 60, order_by=FD.TRADE_ORDER, count_column=None, extra=[
        F.count(F.when(late, 1)).alias("late_trades"),
        F.sum(F.when(late, F.col("size"))).alias("late_volume"),
    ])
    return bars.where(F.col("late_trades") > 0).select(
        "symbol", "interval_start", *C.VALUE_COLUMNS, "late_trades", "late_volume")


def feed_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly health of the landed feed."""
    view = FeedView(spark, tables_dir, materialize=True)
    flagged = FD.flag_late(view.accepted, view.clocks)
    return FD.frame_health(view.frames, view.elements, flagged)


def incomplete_feed_candles(spark: SparkSession, tables_dir: str, silence: float = 60) -> DataFrame:
    """Closed candles whose minute the collector did not hear in full: no frame
    of any kind came for more than ``silence`` seconds, or the minute lies
    partly before the first frame or after the last."""
    view = FeedView(spark, tables_dir, materialize=True)
    bars = materialize_df(closed_feed_candles(view, count_column="trade_count"))
    gaps = FD.silent_times(view.frames, silence, bars.select("interval_start"))
    silent = FD.seconds_per_minute(gaps).withColumnRenamed("seconds", "silent_seconds")
    return bars.join(silent, "interval_start").select("symbol", "interval_start", "silent_seconds", "trade_count", "volume")


def run_collector(spark: SparkSession, tables_dir: str, output_dir: str, run_id: str,
                  products: list[str] | None = None, **options) -> dict:
    """The collector as a batch job with its side effects:

    * publish every closed candle once as a topic record keyed by symbol, value
      as JSON stamped with its emit time, to ``output_dir/topic`` or a broker
      (``options``: see ``publish_records``);
    * quarantine unparseable frames and rejected trades under ``run_id``;
    * return how many candles were published and how many trades were late.
    """
    out = output_dir.rstrip("/")
    view = FeedView(spark, tables_dir, materialize=True)
    records = C.candle_records(closed_feed_candles(view, products), FEED_SOURCE)
    publish_records(C.encode_candle_records(records), f"{out}/topic", run_id, **options)
    bad_frames = view.frames.where(F.col("channel").isNull()).select(
        "frame_offset", F.lit(None).cast("int").alias("event_pos"), F.lit(None).cast("int").alias("trade_pos"),
        F.lit("unparseable").alias("reason"))
    bad_trades = view.elements.where(F.col("reason").isNotNull()).select(
        "frame_offset", "event_pos", "trade_pos", "reason")
    overwrite_partitions(bad_frames.unionByName(bad_trades).withColumn("run_id", F.lit(run_id)),
                         f"{out}/quarantine", ["run_id"])
    late = FD.flag_late(view.accepted, view.clocks).where(F.col("late")).count()
    published = None if options.get("bootstrap_servers") else published_records(spark, f"{out}/topic", run_id).count()
    return {"published": published, "late_trades": late}


def run_late_trade_repair(spark: SparkSession, tables_dir: str, table_base: str) -> str:
    """Upsert the corrected candles of late-trade keys into the candle table
    (a new snapshot): each correction is stamped with the repair time, so it
    wins over the record it replaces."""
    from tickwise.sources.sinks import SnapshotStore

    store = SnapshotStore(spark, table_base)
    current = store.latest_path()
    table = spark.read.schema(C.CANDLES).parquet(current) if current else read_table(spark, tables_dir, "candles")
    repaired = late_trade_repair(spark, tables_dir).select("symbol", "interval_start", *C.VALUE_COLUMNS)
    corrections = C.candle_records(repaired, FEED_SOURCE)
    return store.write(C.latest_versions(C.versions(table, None).unionByName(C.versions(corrections, None))))

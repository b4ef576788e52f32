"""Incremental one-minute candles from a stream of trades or feed frames.

A candle is emitted once the stream's clock has passed its minute; a trade
that arrives for an already emitted minute produces a revised full record for
that key instead of being dropped. Spark's watermark aggregation would drop
such trades, so the open candles are kept as mergeable partial aggregates in
versioned state: (first order key, open, last order key, close, high, low,
volume, trade count) merge exactly in any order and any batching.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.times import epoch_day, floor_epoch_seconds
from tickwise.operators import feed as FD
from tickwise.operators.candles import VALUE_COLUMNS, encode_candle_records
from tickwise.schemas import FEED_FRAMES, PUBLISHED_CANDLES, TRADES
from tickwise.session import ensure_utc, job_folder
from tickwise.sources.sinks import overwrite_partitions
from tickwise.sources.tables import read_or_empty
from tickwise.sources.topic import read_landed_stream
from tickwise.streaming.state import BatchState, DayVersionedState, SeenRanges

KEY = ["symbol", "interval_start"]


def partial_bars(trades: DataFrame, order_cols) -> DataFrame:
    """Trades -> mergeable partial candles per (symbol, minute)."""
    order = F.struct(*[F.col(c) for c in order_cols])
    return trades.withColumn("interval_start", floor_epoch_seconds(F.col("trade_time"), 60)).groupBy(*KEY).agg(
        F.min(order).alias("first_ord"), F.min_by("price", order).alias("open"),
        F.max(order).alias("last_ord"), F.max_by("price", order).alias("close"),
        F.max("price").alias("high"), F.min("price").alias("low"),
        F.sum("size").alias("volume"), F.count(F.lit(1)).alias("trade_count"),
        F.max("trade_time").alias("max_time"))


def merge_partials(partials: DataFrame) -> DataFrame:
    """Combine stacked partial candles of the same key."""
    return partials.groupBy(*KEY).agg(
        F.min("first_ord").alias("first_ord"), F.min_by("open", "first_ord").alias("open"),
        F.max("last_ord").alias("last_ord"), F.max_by("close", "last_ord").alias("close"),
        F.max("high").alias("high"), F.min("low").alias("low"),
        F.sum("volume").alias("volume"), F.sum("trade_count").alias("trade_count"),
        F.max("max_time").alias("max_time"))


@dataclass
class Extracted:
    """What one micro-batch contributes: accepted trades and its clock (epoch
    seconds; a minute is closed when interval_start + 60 <= clock)."""

    trades: DataFrame
    clock: int | None


class IncrementalCandles:
    """foreachBatch handler maintaining partial candles and the clock."""

    def __init__(self, spark: SparkSession, folder: str, extract: Callable[[DataFrame, int], Extracted],
                 order_cols, finish: Callable[[DataFrame], DataFrame],
                 publish: Callable[[DataFrame, int], None] | None = None):
        self.spark = spark
        self.folder = folder
        self.extract = extract
        self.order_cols = order_cols
        self.finish = finish
        self.publish = publish
        self.state = DayVersionedState(spark, f"{folder}/state")
        self.clock_state = BatchState(spark, f"{folder}/clock")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        got = self.extract(batch, batch_id)
        trades = got.trades.persist()
        prev_clock_df = self.clock_state.read_before(batch_id)
        prev_clock = prev_clock_df.first()["clock"] if prev_clock_df is not None else None
        clocks = [c for c in (prev_clock, got.clock) if c is not None]
        clock = max(clocks) if clocks else None

        fresh = partial_bars(trades, self.order_cols).withColumn("_day", epoch_day(F.col("interval_start"))).persist()
        touched_days = {r["_day"] for r in fresh.select("_day").distinct().collect()}
        # Days whose minutes this batch's clock closes for the first time.
        closing_days = set()
        if clock is not None:
            stored = self.state.days(batch_id)
            first = (prev_clock - 60) // 86400 if prev_clock is not None else min(stored + [clock // 86400])
            closing_days = {d for d in stored if first <= d <= (clock - 60) // 86400}
        previous = self.state.read_before(batch_id, days=touched_days | closing_days)
        if previous is not None:
            previous = previous.withColumn("_day", epoch_day(F.col("interval_start")))
        stacked = fresh if previous is None else previous.unionByName(fresh)
        merged = merge_partials(stacked).withColumn("_day", epoch_day(F.col("interval_start"))).persist()
        if touched_days:
            self.state.write(batch_id, merged.where(F.col("_day").isin(list(touched_days))))
        self.clock_state.write(batch_id, self.spark.createDataFrame([(clock,)], "clock long"))

        if clock is not None:
            closed_now = F.col("interval_start") + 60 <= F.lit(clock)
            closed_before = (F.col("interval_start") + 60 <= F.lit(prev_clock)) if prev_clock is not None else F.lit(False)
            touched = fresh.select(*KEY).withColumn("_touched", F.lit(True))
            emit = merged.drop("_day").join(touched, KEY, "left").where(
                closed_now & (F.col("_touched").isNotNull() | ~closed_before)).drop("_touched")
            out = self.finish(emit).withColumn("batch_id", F.lit(batch_id).cast("long")).persist()
            overwrite_partitions(out, f"{self.folder}/published", ["batch_id"])
            if self.publish is not None:
                self.publish(out, batch_id)
            out.unpersist()
            late = trades.withColumn("interval_start", floor_epoch_seconds(F.col("trade_time"), 60)).where(
                closed_before).agg(F.count(F.lit(1)).alias("late_trades")).withColumn(
                "batch_id", F.lit(batch_id).cast("long"))
            overwrite_partitions(late, f"{self.folder}/late_counts", ["batch_id"])
        merged.unpersist()
        fresh.unpersist()
        trades.unpersist()


def newest_published(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """Final table of a candle stream: the newest published record per key;
    empty while no minute has closed."""
    published = read_or_empty(spark, f"{folder}/published", PUBLISHED_CANDLES)
    return published.groupBy(*KEY).agg(
        F.max_by(F.struct(*[c for c in columns if c not in KEY]), "batch_id").alias("_r")
    ).select(*KEY, *[F.col(f"_r.{c}").alias(c) for c in columns if c not in KEY]).select(*columns)


def run_foreach_batch(stream: DataFrame, handler, checkpoint: str, available_now: bool = True,
                      processing_time: str | None = None):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# ---------------------------------------------------------- trades -> candles

def stream_trade_candles_job(spark: SparkSession, trades_dir: str, folder: str, delay_seconds: int = 0,
                             max_files_per_trigger: int | None = None, table: str = "trades") -> DataFrame:
    """Run the trade-candle stream over landed trades to completion and
    return the newest record per key."""
    if delay_seconds < 0:
        raise ValueError("delay must be at least 0 seconds")
    ensure_utc(spark)
    stream = read_landed_stream(spark, trades_dir, table, TRADES, max_files_per_trigger)

    def extract(batch: DataFrame, batch_id: int) -> Extracted:
        used = batch.where(F.col("symbol").isNotNull() & F.col("trade_time").isNotNull()
                           & F.col("price").isNotNull() & F.col("size").isNotNull())
        latest = batch.agg(F.max(F.unix_seconds("trade_time")).alias("t")).first()["t"]
        return Extracted(used, None if latest is None else latest - delay_seconds)

    def finish(emit: DataFrame) -> DataFrame:
        return emit.select(*KEY, *VALUE_COLUMNS, "trade_count")

    handler = IncrementalCandles(spark, folder, extract, ("trade_time", "seq"), finish)
    run_foreach_batch(stream, SeenRanges(spark, f"{folder}/seen", "seq").once(handler), f"{folder}/checkpoint")
    return newest_published(spark, folder, [*KEY, *VALUE_COLUMNS, "trade_count"])


def stream_trade_candles(spark: SparkSession, tables_dir: str, delay_seconds: int = 0) -> DataFrame:
    """One-minute candles from the trades table read as a stream; a minute
    is emitted once the latest trade time passes its end by ``delay_seconds``."""
    return stream_trade_candles_job(spark, tables_dir, job_folder(spark, "stream_trade_candles"), delay_seconds)


# ------------------------------------------------------------ feed -> candles

FEED_SOURCE = "tradefeed-ws"


def stream_feed_candles_job(spark: SparkSession, frames_dir: str, folder: str, products: list[str] | None = None,
                            max_files_per_trigger: int | None = None, table: str = "feed_frames") -> DataFrame:
    ensure_utc(spark)
    stream = read_landed_stream(spark, frames_dir, table, FEED_FRAMES, max_files_per_trigger)

    def extract(batch: DataFrame, batch_id: int) -> Extracted:
        frames = FD.classify_frames(batch)
        elements = FD.trade_elements(frames)
        write_quarantine(frames, elements, f"{folder}/quarantine", batch_id)
        trades = FD.accepted_trades(elements)
        if products is not None:
            trades = trades.where(F.col("symbol").isin(products))
        clock = FD.heartbeat_clock(frames).agg(F.max("minute_start").alias("m")).first()["m"]
        return Extracted(trades, clock)

    def finish(emit: DataFrame) -> DataFrame:
        records = emit.select(*KEY, *VALUE_COLUMNS, F.lit(FEED_SOURCE).alias("source"),
                              F.lit("1m").alias("granularity"))
        return records.withColumn(
            "timestamp", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"))

    def publish(records: DataFrame, batch_id: int) -> None:
        topic = encode_candle_records(records.select(
            "timestamp", *KEY, *VALUE_COLUMNS, "source", "granularity"))
        ordered = topic.repartition("symbol").sortWithinPartitions("symbol", "interval_start")
        overwrite_partitions(ordered.withColumn("batch_id", F.lit(batch_id).cast("long")),
                             f"{folder}/topic", ["batch_id"])

    handler = IncrementalCandles(spark, folder, extract, FD.TRADE_ORDER, finish, publish)
    run_foreach_batch(stream, SeenRanges(spark, f"{folder}/seen", "frame_offset").once(handler), f"{folder}/checkpoint")
    return newest_published(spark, folder, [*KEY, *VALUE_COLUMNS, "source", "granularity"])


def stream_feed_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collector run continuously over feed frames read as a stream:
    heartbeats close minutes, late trades produce revised full records."""
    return stream_feed_candles_job(spark, tables_dir, job_folder(spark, "stream_feed_candles"))



def write_quarantine(frames: DataFrame, elements: DataFrame, path: str, batch_id: int) -> None:
    """Set aside unparseable frames and rejected trade elements of a batch."""
    bad_frames = frames.where(F.col("channel").isNull()).select(
        "frame_offset", F.lit(None).cast("int").alias("event_pos"), F.lit(None).cast("int").alias("trade_pos"),
        F.lit("unparseable").alias("reason"))
    bad_trades = elements.where(F.col("reason").isNotNull()).select(
        "frame_offset", "event_pos", "trade_pos", "reason")
    overwrite_partitions(bad_frames.unionByName(bad_trades).withColumn("batch_id", F.lit(batch_id).cast("long")),
                         path, ["batch_id"])

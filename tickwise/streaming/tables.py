"""Streams that maintain tables: the candle table upserted from the topic,
and the typed trades table decoded from feed frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import candles as C
from tickwise.operators import feed as FD
from tickwise.functions.times import epoch_day
from tickwise.schemas import CANDLE_COLUMNS, FEED_FRAMES
from tickwise.session import ensure_utc, job_folder
from tickwise.sources.sinks import overwrite_partitions
from tickwise.sources.tables import read_table
from tickwise.sources.topic import read_landed_stream, read_topic_stream
from tickwise.streaming.candles import run_foreach_batch, write_quarantine
from tickwise.streaming.state import LATEST, DayVersionedState, SeenRanges


class CandleUpsert:
    """foreachBatch handler: merge each batch of topic records into the
    candle table by the winner rule. The table keeps the rule's ordering
    columns, so the result does not depend on arrival order or batching. It
    is stored by UTC day (seeded from the archive as version -1), and a batch
    rewrites only the days its records touch."""

    SEED = -1

    def __init__(self, spark: SparkSession, folder: str, archive: DataFrame):
        self.spark = spark
        self.folder = folder
        self.archive = archive
        self.table = DayVersionedState(spark, f"{folder}/table")

    def _seed(self) -> None:
        if not self.table.days():
            seed = C.latest_versions_with_order(C.versions(self.archive, None))
            self.table.write(self.SEED, seed.withColumn("_day", epoch_day(F.col("interval_start"))))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self._seed()
        decoded = C.decode_candle_topic(batch).persist()
        overwrite_partitions(C.rejected_records(decoded).withColumn("batch_id", F.lit(batch_id).cast("long")),
                             f"{self.folder}/quarantine", ["batch_id"])
        incoming = C.versions(None, C.accepted_records(decoded)).withColumn(
            "_day", epoch_day(F.col("interval_start"))).persist()
        days = {r["_day"] for r in incoming.select("_day").distinct().collect()}
        if days:
            current = self.table.read_before(batch_id, days=days)
            candidates = incoming.drop("_day")
            if current is not None:
                current = current.select(*CANDLE_COLUMNS, "_src", "_part", "_off").withColumn(
                    "_emit", C.parse_iso_time(F.col("timestamp")))
                candidates = current.unionByName(candidates)
            merged = C.latest_versions_with_order(candidates)
            self.table.write(batch_id, merged.withColumn("_day", epoch_day(F.col("interval_start"))))
        incoming.unpersist()
        decoded.unpersist()

    def current(self) -> DataFrame:
        self._seed()
        return self.table.read_before(LATEST).select(*CANDLE_COLUMNS)


def stream_upsert_candles_job(spark: SparkSession, tables_dir: str, folder: str,
                              max_files_per_trigger: int | None = None, bootstrap_servers: str | None = None,
                              topic: str | None = None) -> DataFrame:
    ensure_utc(spark)
    stream = read_topic_stream(spark, bootstrap_servers=bootstrap_servers, topic=topic, landed_dir=tables_dir,
                               max_files_per_trigger=max_files_per_trigger, starting_offsets="earliest")
    handler = CandleUpsert(spark, folder, read_table(spark, tables_dir, "candles"))
    run_foreach_batch(stream, handler, f"{folder}/checkpoint")
    return handler.current()


def stream_upsert_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The candle table seeded with the archive and continuously upserted
    from the topic read as a stream; returns the table once the topic is
    consumed."""
    return stream_upsert_candles_job(spark, tables_dir, job_folder(spark, "stream_upsert_candles"))


def stream_decode_feed_trades_job(spark: SparkSession, tables_dir: str, folder: str,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Decode feed frames as a stream into an append-only trades table.

    Stored copies of a frame are dropped by the ranges of offsets seen; each batch's rows are written under
    its batch id, so a replayed batch replaces rather than repeats them."""
    ensure_utc(spark)
    stream = read_landed_stream(spark, tables_dir, "feed_frames", FEED_FRAMES, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        frames = FD.classify_frames(batch)
        elements = FD.trade_elements(frames).persist()
        write_quarantine(frames, elements, f"{folder}/quarantine", batch_id)
        overwrite_partitions(
            FD.accepted_trades(elements).select(*FD.TRADE_COLUMNS).withColumn("batch_id", F.lit(batch_id).cast("long")),
            f"{folder}/trades", ["batch_id"])
        elements.unpersist()

    run_foreach_batch(stream, SeenRanges(spark, f"{folder}/seen", "frame_offset").once(handle), f"{folder}/checkpoint")
    return spark.read.parquet(f"{folder}/trades").select(*FD.TRADE_COLUMNS)


def stream_decode_feed_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed frames decoded continuously into the typed trades table."""
    return stream_decode_feed_trades_job(spark, tables_dir, job_folder(spark, "stream_decode_feed_trades"))

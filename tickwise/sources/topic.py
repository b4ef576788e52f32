"""Kafka-shaped sources and sinks.

With a broker, candle records are read and written through Spark's Kafka
connector. Without one (tests, replays of landed data) the same records are
read from and landed in Parquet folders with the Kafka row layout (key,
value, topic, partition, offset, timestamp, timestampType).

A landed topic is a folder with the records of each publication and a log. A
publication counts once its log entry is complete; the entry also says where
each partition's offsets go on. Publishing again under the same id adds nothing,
and what a failed attempt left behind is replaced."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.schemas import CANDLE_TOPIC
from tickwise.session import materialize
from tickwise.sources.sinks import SUCCESS_MARKER, list_children, path_exists

DEFAULT_TOPIC = "market-candles-1m"
ENTRY = "publication="


def read_topic_stream(spark: SparkSession, *, bootstrap_servers: str | None = None, topic: str | None = None,
                      landed_dir: str | None = None, landed_name: str = "candle_topic",
                      starting_offsets: str = "latest", max_files_per_trigger: int | None = None) -> DataFrame:
    """Candle topic as a stream: from a broker when ``bootstrap_servers`` is
    given (starting at ``starting_offsets``), else from landed Parquet files."""
    if bootstrap_servers:
        return (spark.readStream.format("kafka")
                .option("kafka.bootstrap.servers", bootstrap_servers)
                .option("subscribe", topic)
                .option("startingOffsets", starting_offsets)
                .load())
    return read_landed_stream(spark, landed_dir, landed_name, CANDLE_TOPIC, max_files_per_trigger)


def read_landed_stream(spark: SparkSession, folder: str, name: str, schema, max_files_per_trigger=None) -> DataFrame:
    """Stream one landed table of ``folder``, stored as a file or as a folder
    of part files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The brackets make a pattern that matches this one name: a stream may then
    # start from a single file as well as from a folder.
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parque[t]")


def _publications(spark: SparkSession, folder: str) -> list[str]:
    """Names of the complete publications of a landed topic."""
    return [name for name in list_children(spark, f"{folder}/log")
            if name.startswith(ENTRY) and path_exists(spark, f"{folder}/log/{name}/{SUCCESS_MARKER}")]


def published_records(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Records of a landed topic, those of one publication if ``run_id`` is
    given. A topic that nothing was published to is empty."""
    folder = folder.rstrip("/")
    names = [n for n in _publications(spark, folder) if run_id is None or n == ENTRY + run_id]
    if not names:
        return spark.createDataFrame([], CANDLE_TOPIC)
    return spark.read.schema(CANDLE_TOPIC).parquet(*[f"{folder}/records/{n}" for n in names])


def _with_offsets(records: DataFrame, next_offsets: DataFrame, partitions: int) -> DataFrame:
    """Give records a partition by their symbol and gapless offsets that rise
    with time. Records are sorted into ranges, and a range starts where the
    ones before it end, so that one partition can span many tasks."""
    order = ["partition", "interval_start", "symbol", "value"]
    keyed = records.withColumn("partition", F.pmod(F.xxhash64("symbol"), F.lit(partitions)).cast("int"))
    # The id counts the rows of a task in its low 33 bits. Stored with the rows,
    # it cannot change when a lost task is repeated.
    placed = materialize(keyed.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "_row", F.monotonically_increasing_id()).withColumn("_range", F.shiftright("_row", 33)))
    earlier = Window.partitionBy("partition").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("partition", "_range").agg(F.min("_row").alias("_first"), F.count("*").alias("_n")).withColumn(
        "_start", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).join(next_offsets, "partition", "left")
    offset = F.coalesce("next_offset", F.lit(0)) + F.col("_start") + F.col("_row") - F.col("_first")
    return placed.join(starts, ["partition", "_range"]).withColumn("offset", offset)


def publish_records(records: DataFrame, folder: str, run_id: str, *, topic: str = DEFAULT_TOPIC, partitions: int = 1,
                    bootstrap_servers: str | None = None) -> None:
    """Publish (key, value, symbol, interval_start) records once under
    ``run_id``, oldest minute first within a symbol.

    They land in ``folder``, or go to a broker if one is given; ``folder`` then
    holds only the log. A broker cannot take back what a failed attempt sent, so
    repeating such an attempt may send some records twice. A landed topic has one
    writer at a time.
    """
    spark, folder, entry = records.sparkSession, folder.rstrip("/"), f"{ENTRY}{run_id}"
    done = _publications(spark, folder)
    if entry in done:
        return
    log_schema = "partition int, next_offset long"
    if bootstrap_servers:
        (records.repartition("symbol").sortWithinPartitions("symbol", "interval_start").select("key", "value")
         .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save())
        log = spark.createDataFrame([], log_schema)
    else:
        earlier = spark.read.schema(log_schema).parquet(*[f"{folder}/log/{n}" for n in done]).groupBy("partition").agg(
            F.max("next_offset").alias("next_offset")) if done else spark.createDataFrame([], log_schema)
        landed = _with_offsets(records, earlier, partitions).withColumns({
            "topic": F.lit(topic), "timestamp": F.current_timestamp(), "timestampType": F.lit(0)})
        path = f"{folder}/records/{entry}"
        landed.select(*CANDLE_TOPIC.fieldNames()).write.mode("overwrite").parquet(path)
        log = spark.read.schema(CANDLE_TOPIC).parquet(path).groupBy("partition").agg((F.max("offset") + 1).alias("next_offset"))
    log.coalesce(1).write.mode("overwrite").parquet(f"{folder}/log/{entry}")

"""Raw feed frames as landed: JSON text per frame, from files or a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.schemas import FEED_FRAMES


def frames_from_text(lines: DataFrame, first_offset: int = 0) -> DataFrame:
    """One frame per line of text (column ``value``), numbered in landing
    order. ``monotonically_increasing_id`` follows file and line order
    without a shuffle; numbers are unique but not dense."""
    return lines.select(
        (F.monotonically_increasing_id() + F.lit(first_offset)).alias("frame_offset"),
        F.current_timestamp().alias("received_at"),
        F.col("value"),
    )


def read_feed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Landed frames: a Parquet table with the frame schema, or text files
    holding one JSON frame per line (``fmt='text'``)."""
    if fmt == "text":
        return frames_from_text(spark.read.text(path))
    return spark.read.schema(FEED_FRAMES).parquet(path)


def read_feed_stream(spark: SparkSession, path: str, fmt: str = "parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Frames as a stream from a landing folder."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "text":
        return frames_from_text(reader.text(path))
    return reader.schema(FEED_FRAMES).parquet(path)


def frames_from_topic(records: DataFrame) -> DataFrame:
    """Frames carried by a Kafka topic: the value as text, the offset as the
    landing order (single-partition feed topics keep arrival order)."""
    return records.select(
        F.col("offset").alias("frame_offset"), F.col("timestamp").alias("received_at"),
        F.col("value").cast("string").alias("value"))

"""Jobs that watch the models: what drives their forecasts, and whether their
inputs still look as they used to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import candles as C
from tickwise.operators.drift import distance_from_earlier_days
from tickwise.operators.explanations import explained
from tickwise.operators.features import feature_table
from tickwise.plans.backfill import decoded_topic_once
from tickwise.plans.market import archive
from tickwise.schemas import FEATURE_COLUMNS
from tickwise.sources.tables import read_table


def merged_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight model inputs of every candle, archive and topic merged."""
    merged = feature_table(C.versions(archive(spark, tables_dir), decoded_topic_once(spark, tables_dir)))
    return merged.select("symbol", "interval_start", *FEATURE_COLUMNS)


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol, UTC day and model input: the largest difference between the
    cumulative shares of the day's values and of all earlier days' values.
    Values count to nine decimals."""
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.round(c, 9).alias("value")) for c in FEATURE_COLUMNS]))
    day = F.to_date(F.timestamp_seconds("interval_start"))
    values = merged_series(spark, tables_dir).select("symbol", day.alias("day"), each.alias("_each")).select(
        F.struct("symbol", "_each.feature").alias("series"), "day", F.col("_each.value").alias("value"))
    finite = F.col("value").isNotNull() & ~F.isnan("value") & (F.abs("value") != float("inf"))
    found = distance_from_earlier_days(values.where(finite & F.col("day").isNotNull()))
    return found.select("series.symbol", "day", "series.feature", "day_values", "earlier_values", "distance")


def explain_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every forecast as the symbol's mean forecast (``base``) plus what each
    model input adds to it."""
    return explained(merged_series(spark, tables_dir), read_table(spark, tables_dir, "tree_nodes"))

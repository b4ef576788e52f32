"""Mergeable histograms for figures over a run that goes on for months.

A value falls into a bin whose bounds are a fixed ratio apart, so a quantile is
exact to within that ratio, and the number of bins depends on the range of the
values, not on how many there are. Each bin keeps its count and sum. Histograms
of parts add up to the histogram of the whole, so a running figure needs only
the last state and the new values.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Neighbouring bins differ by a thousandth.
RATIO = 1.001
HISTOGRAM = "measure string, bin double, n long, total double"


def _bin(value: Column) -> Column:
    """The lower bound of a value's bin, by magnitude; 0 has its own."""
    step = F.floor(F.ln(F.abs(value)) / F.lit(math.log(RATIO)))
    return F.when(value == 0, 0.0).otherwise(F.signum(value) * F.exp(step * F.lit(math.log(RATIO))))


def histogram(values: DataFrame, measure: str, column: str) -> DataFrame:
    """The histogram of ``column`` under the name ``measure``. Nulls and
    non-finite values are left out."""
    x = F.col(column).cast("double")
    return values.where(F.abs(x) < float("inf")).groupBy(F.lit(measure).alias("measure"), _bin(x).alias("bin")).agg(
        F.count("*").alias("n"), F.sum(x).alias("total"))


def merged(histograms: DataFrame) -> DataFrame:
    """One histogram per measure from stacked ones."""
    return histograms.groupBy("measure", "bin").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))


def summary(histograms: DataFrame, quantile: float) -> DataFrame:
    """Per measure the number of values ``n``, their sum ``total``, ``mean``,
    and ``quantile`` with linear interpolation between ranks. A bin's values
    count as their mean."""
    order = Window.partitionBy("measure").orderBy("bin")
    reach = histograms.select(
        "measure", "n", "total", (F.col("total") / F.col("n")).alias("value"), F.sum("n").over(order).alias("upto"),
        F.sum("n").over(Window.partitionBy("measure")).alias("count"))
    place = F.lit(quantile) * (F.col("count") - 1)

    def at(rank: Column) -> Column:
        return F.min(F.when(F.col("upto") > rank, F.struct("upto", "value"))).getField("value")

    return reach.groupBy("measure").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"), at(F.floor(place)).alias("low"), at(F.ceil(place)).alias("high"),
        F.max(place - F.floor(place)).alias("share")).select(
        "measure", "n", "total", (F.col("total") / F.col("n")).alias("mean"),
        (F.col("low") + (F.col("high") - F.col("low")) * F.col("share")).alias("quantile"))

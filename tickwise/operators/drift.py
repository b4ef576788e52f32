"""How far each day's values are distributed differently from all days before.

The distance is that of Kolmogorov and Smirnov: the largest difference between
two cumulative shares. It needs, for every value of a day, how many earlier
values are no larger. Days are split in halves again and again: on each level
the later half of a span asks the earlier half. So every earlier day answers
exactly once, and a value is copied once per level, not once per later day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.prefix import running_sums
from tickwise.operators.running_quantiles import number_values
from tickwise.session import materialize

SERIES_DAY = ["series", "day"]


#: Rows that one task sorts and adds up at a time.
TASK_ROWS = 500_000


def _earlier_at_most(points: DataFrame, levels: int, tasks: int) -> DataFrame:
    """``points`` with ``_below``: the weight ``f`` of earlier days at or under
    each value. ``day`` counts from 0 and has at most ``levels`` binary digits.
    Day 0 has no earlier days and drops out. Days stay whole within a task."""
    halves = points.withColumn("_level", F.explode(F.sequence(F.lit(0), F.lit(levels - 1)))).withColumns({
        "_span": F.expr("shiftright(day, _level + 1)"), "_later": F.expr("shiftright(day, _level)") % 2 == 1})
    told = halves.withColumn("_told", F.when(F.col("_later"), 0).otherwise(F.col("f")))
    counted = running_sums(told, ["series", "_level", "_span"], "idx", {"_below": "_told"}, tasks=tasks)
    return counted.where("_later").repartition(tasks, *SERIES_DAY).groupBy(*SERIES_DAY, "idx").agg(
        F.max("f").alias("f"), F.max("_equal").alias("_equal"), F.sum("_below").alias("_below"))


def distance_from_earlier_days(values: DataFrame) -> DataFrame:
    """``values``: (series, day, value), with ``day`` a date and no nulls.

    One row per series and day that has earlier days: ``day_values`` and
    ``earlier_values``, the numbers of values compared, and ``distance``."""
    first, last = values.agg(F.min("day"), F.max("day")).first()
    if first is None:
        first = last = "1970-01-01"
    start = F.lit(first).cast("date")
    freq = materialize(values.groupBy("series", F.date_diff("day", start).alias("day"), F.col("value").alias("v")).agg(
        F.count(F.lit(1)).alias("f")))
    same = Window.partitionBy("series", "idx").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    points = materialize(freq.join(number_values(freq, "series"), ["series", "v"]).select(
        *SERIES_DAY, "idx", "f", F.coalesce(F.sum("f").over(same), F.lit(0)).alias("_equal")))
    before = Window.partitionBy("series").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    sizes = points.groupBy(*SERIES_DAY).agg(F.sum("f").alias("day_values")).withColumn(
        "earlier_values", F.sum("day_values").over(before)).where("earlier_values > 0")
    upto = Window.partitionBy(*SERIES_DAY).orderBy("idx").rowsBetween(Window.unboundedPreceding, 0)
    levels = max(1, (last - first).days.bit_length()) if first != last else 1
    tasks = 1 + points.count() * levels // TASK_ROWS
    placed = _earlier_at_most(points, levels, tasks).withColumn("_own", F.sum("f").over(upto)).join(sizes, SERIES_DAY)

    def gap(own, below):
        return F.abs(own / F.col("day_values") - below / F.col("earlier_values"))

    # Between two of the day's values only the earlier share moves, and only up:
    # it differs most at a value or just under one.
    widest = F.greatest(gap(F.col("_own"), F.col("_below")), gap(F.col("_own") - F.col("f"), F.col("_below") - F.col("_equal")))
    return placed.groupBy(*SERIES_DAY, "day_values", "earlier_values").agg(F.max(widest).alias("distance")).select(
        "series", F.date_add(start, F.col("day")).alias("day"), "day_values", "earlier_values", "distance")

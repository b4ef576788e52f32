"""Exact quantiles per group without holding a group in one task.

Spark's exact ``percentile`` merges every distinct value of a group into one
map in one task. Here values are reduced to (group, value, frequency), sorted
into range partitions, and numbered by a running count inside each partition
plus the counts of the partitions before it; the rows holding the wanted ranks
are then read off. A large group spans many partitions. Values follow Spark's
order, in which NaN is above infinity. Interpolation follows numpy's default:
the value at rank q*(n-1), linearly between the neighbouring sorted values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.session import materialize


def _ranked(values: DataFrame, group: list[str], value: str, weight) -> DataFrame:
    """(group, v, f, _before): distinct values, how often each occurs, and how
    many of the group's values are smaller."""
    freq = values.where(F.col(value).isNotNull()).groupBy(*group, F.col(value).alias("v")).agg(
        F.sum(weight).cast("long").alias("f"))
    # The partition number is stored with the rows: ranges come from a sample
    # and could differ if they were computed again.
    placed = materialize(freq.repartitionByRange(*group, "v").withColumn("_part", F.spark_partition_id()))
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy(*group, "_part").agg(F.sum("f").alias("_n")).select(
        *group, "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy(*group)).alias("_total"))
    inside = Window.partitionBy(*group, "_part").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    local = placed.withColumn("_local", F.coalesce(F.sum("f").over(inside), F.lit(0)))
    return local.join(offsets, [*group, "_part"]).select(
        *group, "v", "f", "_total", (F.col("_offset") + F.col("_local")).alias("_before"))


def exact_quantiles(values: DataFrame, group: list[str], value: str, quantiles: dict[str, float],
                    weight: str | None = None) -> DataFrame:
    """One row per group with a column per ``quantiles`` entry (name -> q)
    holding the exact interpolated quantile of ``value`` (nulls ignored;
    ``weight`` counts repeated values). Groups without values or with a null
    key are absent."""
    ranked = _ranked(values, group, value, F.col(weight) if weight else F.lit(1))

    def at(rank):
        """The value that holds a rank (from 0) in its group's sorted values."""
        return F.max(F.when((F.col("_before") <= rank) & (rank < F.col("_before") + F.col("f")), F.col("v")))

    sides, out = [], []
    for i, (name, q) in enumerate(quantiles.items()):
        place = F.lit(float(q)) * (F.col("_total") - 1)
        sides += [at(F.floor(place)).alias(f"_lo{i}"), at(F.ceil(place)).alias(f"_hi{i}"),
                  F.max(place - F.floor(place)).alias(f"_share{i}")]
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        out.append(F.when(lo == hi, lo).otherwise(lo + (hi - lo) * F.col(f"_share{i}")).cast("double").alias(name))
    return ranked.groupBy(*group).agg(*sides).select(*group, *out)

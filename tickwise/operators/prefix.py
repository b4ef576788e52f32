"""Running aggregates over a long ordered sequence without one giant task.

A running value over a whole Kafka partition (or a whole symbol) as a single
window would put the entire sequence into one task. Here the sequence is cut
into fixed blocks of its order key: per-block totals form a small table whose
own running value is cheap, and each block then finishes the job locally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_max_before(df: DataFrame, group: list[str], order: str, value: str, output: str,
                       block_size: int = 100_000) -> DataFrame:
    """Add ``output``: the max of ``value`` over rows of the same ``group``
    whose ``order`` is strictly smaller (null when there are none). ``order``
    must be unique within a group."""
    blk = F.floor(F.col(order) / F.lit(block_size)).cast("long")
    tagged = df.withColumn("_pblk", blk)
    per_block = tagged.groupBy(*group, "_pblk").agg(F.max(value).alias("_bmax"))
    earlier_blocks = Window.partitionBy(*group).orderBy("_pblk").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_block.select(*group, "_pblk", F.max("_bmax").over(earlier_blocks).alias("_carry"))
    inside = Window.partitionBy(*group, "_pblk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        tagged.withColumn("_local", F.max(value).over(inside))
        .join(carried, [*group, "_pblk"], "left")
        .withColumn(output, F.greatest("_local", "_carry"))
        .drop("_pblk", "_local", "_carry")
    )


def running_sums(df: DataFrame, group: list[str], order: str, values: dict[str, str],
                 block_size: int = 100_000, tasks: int | None = None) -> DataFrame:
    """Add running totals: for each ``output: value`` pair, the sum of
    ``value`` over rows of the same ``group`` with ``order`` at or below this
    row's (ties included). Computed per block of ``order`` plus a prefix over
    the small per-block table. ``tasks`` sets the number of tasks that share the
    blocks, by default the session's."""
    blk = F.floor(F.col(order) / F.lit(block_size)).cast("long")
    tagged = df.withColumn("_pblk", blk)
    if tasks:
        tagged = tagged.repartition(tasks, *group, "_pblk")
    per_block = tagged.groupBy(*group, "_pblk").agg(
        *[F.sum(v).alias(f"_b_{o}") for o, v in values.items()])
    earlier = Window.partitionBy(*group).orderBy("_pblk").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_block.select(
        *group, "_pblk", *[F.coalesce(F.sum(f"_b_{o}").over(earlier), F.lit(0)).alias(f"_c_{o}") for o in values])
    inside = Window.partitionBy(*group, "_pblk").orderBy(order).rangeBetween(Window.unboundedPreceding, 0)
    out = tagged.withColumns({f"_l_{o}": F.sum(v).over(inside) for o, v in values.items()}).join(
        carried, [*group, "_pblk"], "left")
    return out.withColumns({o: F.col(f"_l_{o}") + F.col(f"_c_{o}") for o in values}).drop(
        "_pblk", *[f"_l_{o}" for o in values], *[f"_c_{o}" for o in values])

"""Stable shards by weighted rendezvous hashing, with built-in functions only.

Every shard draws a number for a record's key, and the record goes to the shard
with the best draw. A draw depends on nothing but the key, the shard's index and
its weight. So a new shard takes records only into itself, a changed weight moves
records only to or from its shard, and no table of places has to be kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.batches import unused
from tickwise.session import materialize


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard of ``key``, an index into ``weights``. A shard gets its weight's
    share of the keys, one of weight 0 none. Equal keys share a shard whatever
    their type is, and so do all null keys."""
    if not any(w > 0 for w in weights) or not all(0 <= w < float("inf") for w in weights):
        raise ValueError("weights must be finite, none below 0 and at least one above")
    shards = F.array(*[F.struct(F.lit(i).alias("shard"), F.lit(float(w)).alias("weight"))
                       for i, w in enumerate(weights) if w > 0])

    def draw(s: Column) -> Column:
        # The middle of one of 2^52 equal steps between 0 and 1: never 0 or 1.
        share = (F.shiftrightunsigned(F.xxhash64(key.cast("string"), s.shard), 12) + F.lit(0.5)) / F.lit(2.0 ** 52)
        return F.struct((F.ln(share) / s.weight).alias("draw"), (-s.shard).alias("shard"))

    return -F.array_max(F.transform(shards, draw)).getField("shard")


def with_slots(rows: DataFrame, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """``rows`` with their place in their shard, counted from 0 without gaps.

    Rows are numbered within the partition that they already stand in, and each
    partition starts where the ones before it end, so a shard of any size is
    spread over many tasks. ``rows`` are written to the checkpoint folder first,
    since partitions must not change in between: select no more columns than the
    result needs. Which of a shard's rows gets which slot is left open.
    """
    part, count, base, other = (unused(rows, n) for n in ("_part", "_count", "_base", "_shard"))
    placed = materialize(rows.withColumn(part, F.spark_partition_id()))
    inside = Window.partitionBy(shard, part).orderBy(F.lit(0))
    earlier = Window.partitionBy(other).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(F.col(shard).alias(other), part).agg(F.count("*").alias(count)).select(
        other, F.col(part).alias(count), F.coalesce(F.sum(count).over(earlier), F.lit(0)).alias(base))
    numbered = placed.withColumn(slot, F.row_number().over(inside) - 1)
    return numbered.join(starts, (F.col(shard) == F.col(other)) & (F.col(part) == F.col(count))).withColumn(
        slot, F.col(slot) + F.col(base)).drop(part, count, base, other)

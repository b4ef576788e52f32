"""Exact two-dimensional dominance counts without pairing rows.

For query points (group, c, x) count the points (group, y, m) with y < c and
m > x. The prefix [0, c) of the first coordinate is cut into at most 15 radix
-16 nodes per digit; every point is filed under the one node per digit level
that holds it. A query then needs, per node it touches, the number of the
node's points with m > x -- a rank, computed as a running count ordered by m
in bounded blocks (``prefix.running_sums``). Points are copied once per digit
level and queries at most 15 times per level; no group is unbounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.operators.prefix import running_sums

RADIX_BITS = 4
RADIX = 1 << RADIX_BITS


def dominance_counts(points: DataFrame, queries: DataFrame, group: list[str], levels: int,
                     rank_block: int = 86400, weight: str | None = None) -> DataFrame:
    """``points``: group columns, ``y`` (non-negative long), ``m`` (long),
    and optionally a ``weight`` column (default 1 per point).
    ``queries``: group columns, ``qid``, ``c`` (long), ``x`` (long).
    Returns (qid, count) for every query: the weight of points with y < c
    and m > x. ``levels`` digits of RADIX_BITS bits must cover the largest
    coordinate."""
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    lvl = F.explode(F.sequence(F.lit(0), F.lit(levels - 1))).alias("_lvl")
    keyed = points.select(*group, "y", "m", w.alias("_pw"), lvl).select(
        *group, "_lvl", F.expr(f"shiftright(y, _lvl * {RADIX_BITS})").alias("_node"),
        F.col("m").alias("_v"), F.col("_pw").alias("_w"), F.lit(None).cast("long").alias("qid"))
    per_level = queries.select(*group, "qid", "c", "x", lvl).withColumn(
        "_digit", F.expr(f"shiftright(c, _lvl * {RADIX_BITS}) & {RADIX - 1}"))
    asked = per_level.where(F.col("_digit") > 0).select(
        *group, "qid", "x", "_lvl",
        F.explode(F.sequence(F.lit(0), F.col("_digit") - 1)).alias("_j"),
        F.expr(f"shiftright(c, (_lvl + 1) * {RADIX_BITS})").alias("_hi"),
    ).select(
        *group, "_lvl", (F.col("_hi") * RADIX + F.col("_j")).alias("_node"),
        F.col("x").alias("_v"), F.lit(0).cast("long").alias("_w"), "qid")
    nodes = [*group, "_lvl", "_node"]
    totals = keyed.groupBy(*nodes).agg(F.sum("_w").alias("_total"))
    ranked = running_sums(keyed.unionByName(asked), nodes, "_v", {"_le": "_w"}, block_size=rank_block)
    answers = ranked.where(F.col("qid").isNotNull()).join(totals, nodes, "left").select(
        "qid", (F.coalesce(F.col("_total"), F.lit(0)) - F.coalesce(F.col("_le"), F.lit(0))).alias("_gt"))
    summed = answers.groupBy("qid").agg(F.sum("_gt").alias("count"))
    return queries.select("qid").join(summed, "qid", "left").select(
        "qid", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))

"""Exact running quantiles (per batch, over all earlier batches of a run)
without gathering a run into one task.

Each run's distinct values are numbered in sorted order by a range-
partitioned sort plus per-partition offsets, and the numbering is
materialized. For every (run, batch) the wanted rank is then found by a
radix-16 search over that numbering: each pass asks, for 15 thresholds per
target, how much weight lies at batch <= b with index <= t -- a weighted
dominance count (``operators/dominance.py``) -- and narrows the target's
index range sixteen-fold. Interpolation follows numpy's default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.operators.dominance import RADIX, RADIX_BITS, dominance_counts
from tickwise.operators.prefix import running_sums
from tickwise.session import materialize


def number_values(freq: DataFrame, group: str) -> DataFrame:
    """(group, v) distinct -> (group, v, idx) with idx 0.. in value order."""
    distinct = freq.select(group, "v").distinct()
    ordered = distinct.repartitionByRange(group, "v").sortWithinPartitions(group, "v").select(
        group, "v", F.spark_partition_id().alias("_p"), F.monotonically_increasing_id().alias("_id"))
    ordered = materialize(ordered)
    per_part = ordered.groupBy(group, "_p").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    offsets = running_sums(per_part, [group], "_p", {"_upto": "_n"}).select(
        group, "_p", "_first", (F.col("_upto") - F.col("_n")).alias("_base"))
    return materialize(ordered.join(offsets, [group, "_p"]).select(
        group, "v", (F.col("_base") + F.col("_id") - F.col("_first")).alias("idx")))


def running_quantile(values: DataFrame, markers: DataFrame, q: float, group: str = "run_id",
                     order: str = "batch_id", value: str = "value", weight: str = "freq",
                     max_passes: int = 20) -> DataFrame:
    """``values``: (group, order, value, weight) with non-null values;
    ``markers``: (group, order) rows to answer. Returns (group, order, n,
    quantile), n being the weight so far and quantile null when n is 0."""
    freq = materialize(values.groupBy(group, order, F.col(value).alias("v")).agg(
        F.sum(weight).cast("long").alias("f")))
    numbered = number_values(freq, group)
    points = materialize(freq.join(numbered, [group, "v"]).select(
        group, F.col(order).alias("y"), F.col("idx").alias("m"), "f"))
    # Weight so far at every marker: running totals over value rows and markers together.
    stacked = points.select(group, F.col("y").alias(order), F.col("f").alias("_f")).unionByName(
        markers.select(group, order, F.lit(0).cast("long").alias("_f")))
    so_far = running_sums(stacked, [group], order, {"_n": "_f"}).groupBy(group, order).agg(F.max("_n").alias("n"))
    asked = markers.join(so_far, [group, order], "left").select(
        group, order, F.coalesce("n", F.lit(0)).cast("long").alias("n"))
    sizes = numbered.groupBy(group).agg(F.count(F.lit(1)).alias("_distinct"))
    pos = F.lit(float(q)) * (F.col("n") - 1)
    base = materialize(asked.join(sizes, group, "left").withColumn("_tid", F.monotonically_increasing_id()).select(
        group, order, "n", "_tid", F.floor(pos).cast("long").alias("k_lo"), F.ceil(pos).cast("long").alias("k_hi"),
        (pos - F.floor(pos)).alias("frac"), F.coalesce("_distinct", F.lit(0)).alias("_distinct")))
    targets = base.where(F.col("n") > 0).select(
        group, order, F.explode(F.array(
            F.struct((F.col("_tid") * 2).alias("tid"), F.col("k_lo").alias("k")),
            F.struct((F.col("_tid") * 2 + 1).alias("tid"), F.col("k_hi").alias("k")))).alias("_t"),
        F.lit(0).cast("long").alias("lo"), (F.col("_distinct") - 1).cast("long").alias("hi"),
    ).select(group, order, "_t.tid", "_t.k", "lo", "hi")
    targets = materialize(targets)
    top = points.agg(F.max("y")).first()[0] or 0
    levels = max(1, -(-int(top + 1).bit_length() // RADIX_BITS))
    for _ in range(max_passes):
        open_ = targets.where(F.col("lo") < F.col("hi"))
        if open_.isEmpty():
            break
        # Up to 15 cut points splitting [lo, hi] into 16 nearly equal index ranges.
        step = F.greatest(F.lit(1), F.ceil((F.col("hi") - F.col("lo") + 1) / F.lit(RADIX))).cast("long")
        cuts = open_.withColumn("_step", step).select(
            group, order, "tid", "k", "lo", "hi", "_step",
            F.explode(F.sequence(F.lit(1), F.lit(RADIX - 1))).alias("_j")).withColumn(
            "_t", F.col("lo") + F.col("_j") * F.col("_step") - 1).where(F.col("_t") < F.col("hi"))
        cuts = cuts.withColumn("qid", F.col("tid") * RADIX + F.col("_j"))
        counts = dominance_counts(
            points, cuts.select(group, "qid", (F.col(order) + 1).alias("c"), F.col("_t").alias("x")),
            [group], levels, rank_block=1 << 20, weight="f")
        compared = cuts.join(counts, "qid").join(asked.select(group, order, "n"), [group, order]).withColumn(
            "_le", F.col("n") - F.col("count"))
        # The first cut whose weight at or below it exceeds k bounds the answer from above.
        fits = compared.where(F.col("_le") > F.col("k")).groupBy("tid").agg(F.min("_t").alias("_new_hi"))
        misses = compared.where(F.col("_le") <= F.col("k")).groupBy("tid").agg(F.max("_t").alias("_new_lo"))
        narrowed = targets.join(fits, "tid", "left").join(misses, "tid", "left").select(
            group, order, "tid", "k",
            F.when(F.col("lo") < F.col("hi"), F.coalesce(F.col("_new_lo") + 1, F.col("lo"))).otherwise(F.col("lo")).alias("lo"),
            F.when(F.col("lo") < F.col("hi"), F.coalesce(F.col("_new_hi"), F.col("hi"))).otherwise(F.col("hi")).alias("hi"))
        targets = materialize(narrowed)
    else:
        if not targets.where(F.col("lo") < F.col("hi")).isEmpty():
            raise RuntimeError("running quantile search did not converge")
    found = targets.join(numbered.withColumnRenamed("idx", "lo"), [group, "lo"]).select("tid", "v")
    lo_v = found.select(F.col("tid").alias("_tlo"), F.col("v").alias("_vlo"))
    hi_v = found.select(F.col("tid").alias("_thi"), F.col("v").alias("_vhi"))
    out = base.withColumns({"_tlo": F.col("_tid") * 2, "_thi": F.col("_tid") * 2 + 1}).join(
        lo_v, "_tlo", "left").join(hi_v, "_thi", "left")
    return out.select(group, order, "n",
                      (F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * F.col("frac")).alias("quantile"))

"""Data-quality jobs: redelivered trades, topic health, revision audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.times import hour_start
from tickwise.operators import candles as C
from tickwise.operators.dominance import RADIX_BITS, dominance_counts
from tickwise.operators.prefix import running_max_before
from tickwise.session import materialize
from tickwise.sources.tables import read_table


def redelivered_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exchange trades delivered more than once under different arrival
    numbers, with the volume they add to candles.

    One shuffle by (symbol, trade_id) serves both the removal of stored
    copies (same seq) and the per-trade aggregation."""
    trades = read_table(spark, tables_dir, "trades").where(
        F.col("trade_id").isNotNull() & F.col("symbol").isNotNull())
    deliveries = trades.repartition("symbol", "trade_id").dropDuplicates(["symbol", "trade_id", "seq"])
    values = F.struct("trade_time", "price", "size", "side")
    size = F.coalesce(F.col("size"), F.lit(0.0))
    grouped = deliveries.groupBy("symbol", "trade_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.min(values).alias("_lo"),
        F.max(values).alias("_hi"),
        F.sum(size).alias("_total"),
        F.min_by(size, F.col("seq")).alias("_first_size"),
    ).where(F.col("deliveries") >= 2)
    return grouped.select(
        "symbol", "trade_id", "deliveries", "first_seq", "last_seq",
        F.col("_lo").eqNullSafe(F.col("_hi")).alias("same_values"),
        (F.col("_total") - F.col("_first_size")).alias("extra_volume"),
    )


def topic_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly health per topic partition: records, unusable records, null
    keys, redeliveries, revisions and out-of-order arrivals.

    The topic is read and decoded once, into narrow rows in which a digest
    stands for the value. 'Earlier' means a smaller offset in the same
    partition. First offsets per
    value and per key come from partial aggregations joined back; the running
    maximum of interval_start is computed blockwise, so a single-partition
    topic never becomes a single task."""
    # Null values are alike too; no digest is empty.
    digest = F.coalesce(F.unhex(F.sha2("value", 256)), F.lit(b""))
    topic = read_table(spark, tables_dir, "candle_topic").select(
        "partition", "offset", "value", hour_start(F.col("timestamp")).alias("hour_start"),
        F.col("key").isNull().alias("null_key"), digest.alias("digest"))
    own = ("hour_start", "null_key", "digest")
    rows = materialize(C.decode_candle_topic(topic, keep=own).select(
        "partition", "offset", *own, "symbol", "interval_start", "reason"))
    first_value = rows.groupBy("partition", "digest").agg(F.min("offset").alias("_first_value"))
    usable = rows.where(F.col("reason").isNull())
    first_key = usable.groupBy("partition", "symbol", "interval_start").agg(F.min("offset").alias("_first_key"))
    highest = running_max_before(
        usable.select("partition", "offset", "interval_start"), ["partition"], "offset",
        "interval_start", "_max_before").select("partition", "offset", "_max_before")
    flagged = (
        rows.join(first_value, ["partition", "digest"])
        .join(first_key, ["partition", "symbol", "interval_start"], "left")
        .join(highest, ["partition", "offset"], "left")
    )
    ok = F.col("reason").isNull()
    redelivery = F.col("offset") > F.col("_first_value")
    return flagged.groupBy("partition", "hour_start").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(~ok, 1)).alias("unusable"),
        F.count(F.when(F.col("null_key"), 1)).alias("null_keys"),
        F.count(F.when(redelivery, 1)).alias("redeliveries"),
        F.count(F.when(ok & ~redelivery & (F.col("offset") > F.col("_first_key")), 1)).alias("revisions"),
        F.count(F.when(ok & (F.col("interval_start") < F.col("_max_before")), 1)).alias("out_of_order"),
    )


def revisions_beyond_horizon(spark: SparkSession, tables_dir: str, n: int = C.DEFAULT_RETAINED,
                             w: int = C.MIN_RETAINED) -> DataFrame:
    """Topic revisions too old for a live job keeping ``n`` candles per
    symbol to correct exactly, given that a feature row depends on ``w``
    earlier candles.

    Arrival order: every archive row, then topic records by (offset,
    partition). A usable topic record is a revision when its key arrived
    before it; ``newer_keys`` counts the symbol's distinct minutes greater
    than its own that arrived before it -- a dominance count over (arrival,
    minute), computed exactly without pairing records."""
    topic = read_table(spark, tables_dir, "candle_topic")
    width = topic.agg(F.max("partition")).scalar()
    records = materialize(C.accepted_records(C.decode_candle_topic(topic)).select(
        "partition", "offset", "symbol", "interval_start",
        # Arrival coordinate: 0 for the archive, then (offset, partition) in order.
        (F.lit(1) + F.col("offset") * (F.coalesce(width, F.lit(0)) + 1) + F.col("partition")).alias("y")))
    archive = read_table(spark, tables_dir, "candles").where(
        F.col("symbol").isNotNull() & F.col("interval_start").isNotNull()).select(
        "symbol", "interval_start", F.lit(0).cast("long").alias("y"))
    first = archive.unionByName(records.select("symbol", "interval_start", "y")).groupBy(
        "symbol", "interval_start").agg(F.min("y").alias("first_y"))
    # The arrival coordinate is unique per record, so it doubles as the query id.
    revisions = records.join(first, ["symbol", "interval_start"]).where(F.col("first_y") < F.col("y")).select(
        "partition", "offset", "symbol", "interval_start", "y", F.col("y").alias("qid"))
    top = records.agg(F.max("y")).first()[0] or 0
    levels = max(1, -(-int(top).bit_length() // RADIX_BITS))
    counts = dominance_counts(
        first.select("symbol", F.col("first_y").alias("y"), F.col("interval_start").alias("m")),
        revisions.select("symbol", "qid", F.col("y").alias("c"), F.col("interval_start").alias("x")),
        ["symbol"], levels)
    out = revisions.join(counts, "qid").select(
        "partition", "offset", "symbol", "interval_start", F.col("count").alias("newer_keys"),
        (F.col("count") >= F.lit(n - w)).alias("beyond_horizon"))
    return out


def late_topic_records(spark: SparkSession, tables_dir: str, bound_minutes: int = 30) -> DataFrame:
    """Usable topic records that arrived behind their partition's newest
    minute so far: how many minutes behind, and whether that exceeds
    ``bound_minutes`` (a live job closing minutes after that long would have
    missed them). The running maximum is computed blockwise per partition."""
    usable = C.accepted_records(C.decode_candle_topic(read_table(spark, tables_dir, "candle_topic"))).select(
        "partition", "offset", "symbol", "interval_start")
    ahead = running_max_before(usable, ["partition"], "offset", "interval_start", "_newest")
    behind = ((F.col("_newest") - F.col("interval_start")) / 60).cast("long")
    return ahead.where(F.col("interval_start") < F.col("_newest")).select(
        "partition", "offset", "symbol", "interval_start", behind.alias("minutes_behind"),
        (behind > F.lit(bound_minutes)).alias("beyond_bound"))

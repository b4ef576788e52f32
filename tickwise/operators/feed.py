"""Raw exchange feed frames: classification, trade decoding, heartbeat
clocks, quarantine and lateness.

A frame is JSON text with ``channel`` and ``events[]``. Trade frames
(channel 'market_trades') carry ``events[].trades[]``; heartbeat frames carry
``events[].current_time``, the clock that closes one-minute candles. Frames
are stored with a landing order ``frame_offset``; rows sharing an offset are
stored copies of one frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions import json as J
from tickwise.functions.times import floor_epoch_seconds, hour_start, parse_heartbeat_time, parse_iso_time
from tickwise.operators.prefix import running_max_before

TRADES_CHANNEL = "market_trades"
HEARTBEAT_CHANNEL = "heartbeats"
TRADE_ORDER = ("trade_time", "frame_offset", "event_pos", "trade_pos")


def classify_frames(frames: DataFrame) -> DataFrame:
    """Add the parsed frame ``_v`` (VARIANT) and ``channel``; ``channel`` is
    null exactly when the frame is unusable (not a JSON object with a string
    channel)."""
    v = J.parse(F.col("value"))
    parsed = frames.withColumn("_v", v)
    usable = J.is_object(F.col("_v")) & J.is_string(F.col("_v"), "$.channel")
    return parsed.withColumn("channel", F.when(usable, J.get(F.col("_v"), "$.channel", "string")))


def heartbeat_clock(classified: DataFrame) -> DataFrame:
    """Heartbeat frames -> (frame_offset, heartbeat_time, minute_start).

    The clock is the first event with a non-empty ``current_time``; a frame
    whose clock is missing or unreadable keeps a null time."""
    events = J.get_array(F.col("_v"), "$.events")
    with_clock = F.filter(
        events, lambda e: F.length(F.try_variant_get(e, "$.current_time", "string")) > 0)
    first = F.try_variant_get(F.get(with_clock, 0), "$.current_time", "string")
    beats = classified.where(F.col("channel") == HEARTBEAT_CHANNEL).select(
        "frame_offset", "received_at", parse_heartbeat_time(first).alias("heartbeat_time"))
    return beats.withColumn("minute_start", floor_epoch_seconds(F.col("heartbeat_time"), 60))


def trade_elements(classified: DataFrame) -> DataFrame:
    """Every element of ``events[].trades[]`` of trade frames, typed, with
    its array positions and a ``reason`` that is null when it is accepted.

    Accepted: ``product_id`` a JSON string, ``time`` ISO-8601 with 'Z' or an
    offset, ``price`` and ``size`` finite numbers (JSON numbers or numeric
    strings). ``trade_id`` is kept when it is an integer."""
    trades_frames = classified.where(F.col("channel") == TRADES_CHANNEL)
    events = trades_frames.select(
        "frame_offset", "received_at",
        F.posexplode(J.get_array(F.col("_v"), "$.events")).alias("event_pos", "_e"))
    elems = events.select(
        "frame_offset", "received_at", "event_pos",
        F.posexplode(J.get_array(F.col("_e"), "$.trades")).alias("trade_pos", "_t"))
    t = F.col("_t")
    typed = elems.select(
        "frame_offset", "received_at",
        F.col("event_pos").cast("int").alias("event_pos"),
        F.col("trade_pos").cast("int").alias("trade_pos"),
        J.get_integer(t, "$.trade_id").alias("trade_id"),
        J.get_string(t, "$.product_id").alias("symbol"),
        parse_iso_time(J.get_string(t, "$.time")).alias("trade_time"),
        J.get_number(t, "$.price").alias("price"),
        J.get_number(t, "$.size").alias("size"),
        J.get(t, "$.side", "string").alias("side"),
    )

    def finite(c):
        return F.col(c).isNotNull() & ~F.isnan(F.col(c)) & (F.abs(F.col(c)) < F.lit(float("inf")))

    reason = (
        F.when(F.col("symbol").isNull(), F.lit("bad_product_id"))
        .when(F.col("trade_time").isNull(), F.lit("bad_time"))
        .when(~finite("price"), F.lit("bad_price"))
        .when(~finite("size"), F.lit("bad_size"))
    )
    return typed.withColumn("reason", reason)


TRADE_COLUMNS = ["frame_offset", "event_pos", "trade_pos", "trade_id", "symbol",
                 "trade_time", "price", "size", "side"]


def accepted_trades(elements: DataFrame) -> DataFrame:
    return elements.where(F.col("reason").isNull())


def frame_problems(classified: DataFrame, elements: DataFrame, clocks: DataFrame) -> DataFrame:
    """Frames that cannot be used fully, with the first reason that applies:
    'unparseable', 'bad_heartbeat' or 'rejected_trades' (and how many)."""
    rejected = elements.where(F.col("reason").isNotNull()).groupBy("frame_offset").agg(
        F.count(F.lit(1)).cast("int").alias("rejected_trades"))
    bad_beats = clocks.where(F.col("heartbeat_time").isNull()).select(
        "frame_offset", F.lit("bad_heartbeat").alias("reason"), F.lit(0).alias("rejected_trades"))
    unparseable = classified.where(F.col("channel").isNull()).select(
        "frame_offset", F.lit("unparseable").alias("reason"), F.lit(0).alias("rejected_trades"))
    return unparseable.unionByName(bad_beats).unionByName(
        rejected.select("frame_offset", F.lit("rejected_trades").alias("reason"), "rejected_trades"))


def flag_late(trades: DataFrame, clocks: DataFrame) -> DataFrame:
    """Add ``late``: a heartbeat with a smaller frame_offset had already
    closed the trade's minute (its minute_start is greater).

    For each minute, the first offset that closes it is the smallest offset
    among heartbeats of any later minute. That is a running minimum over the
    distinct minutes -- one row per minute of feed time, not per trade --
    computed blockwise, then joined to the trades by minute.
    """
    minute = floor_epoch_seconds(F.col("trade_time"), 60)
    with_minute = trades.withColumn("_minute", minute)
    beats = clocks.where(F.col("minute_start").isNotNull()).groupBy("minute_start").agg(
        F.min("frame_offset").alias("_hb_off")).select(F.col("minute_start").alias("_minute"), "_hb_off")
    minutes = with_minute.select("_minute").distinct().withColumn("_hb_off", F.lit(None).cast("long"))
    table = beats.unionByName(minutes).groupBy("_minute").agg(F.min("_hb_off").alias("_hb_off"))
    # Running max of -offset over rows of greater minute == min offset closing this minute.
    closing = running_max_before(
        table.select(F.lit(0).alias("_all"), (-F.col("_minute")).alias("_neg_minute"),
                     (-F.col("_hb_off")).alias("_neg_off"), "_minute"),
        group=["_all"], order="_neg_minute", value="_neg_off", output="_neg_close",
    ).select("_minute", (-F.col("_neg_close")).alias("_closed_at"))
    return (
        with_minute.join(closing, "_minute", "left")
        .withColumn("late", F.coalesce(F.col("_closed_at") < F.col("frame_offset"), F.lit(False)))
        .drop("_minute", "_closed_at")
    )


def frame_health(classified: DataFrame, elements: DataFrame, late_flags: DataFrame) -> DataFrame:
    """Hourly (received_at) counts of frames by kind and of trade elements
    accepted, rejected and late."""
    frames = classified.withColumn("hour_start", hour_start(F.col("received_at"))).groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("frames"),
        F.count(F.when(F.col("channel").isNull(), 1)).alias("unparseable"),
        F.count(F.when(F.col("channel") == TRADES_CHANNEL, 1)).alias("trade_frames"),
        F.count(F.when(F.col("channel") == HEARTBEAT_CHANNEL, 1)).alias("heartbeat_frames"),
        F.count(F.when(~F.col("channel").isin(TRADES_CHANNEL, HEARTBEAT_CHANNEL), 1)).alias("other_frames"),
    )
    trades = elements.select("received_at", "reason").withColumn(
        "hour_start", hour_start(F.col("received_at"))).groupBy("hour_start").agg(
        F.count(F.when(F.col("reason").isNull(), 1)).alias("accepted_trades"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected_trades"))
    late = late_flags.where(F.col("late")).withColumn(
        "hour_start", hour_start(F.col("received_at"))).groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("late_trades"))
    out = frames.join(trades, "hour_start", "left").join(late, "hour_start", "left")
    return out.select(
        "hour_start", "frames", "unparseable", "trade_frames", "heartbeat_frames", "other_frames",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("accepted_trades", "rejected_trades", "late_trades")],
    )


def silent_times(frames: DataFrame, silence: float, minutes: DataFrame) -> DataFrame:
    """Times (``start``, ``end`` in microseconds) in which nothing was heard:
    between neighbouring frames more than ``silence`` seconds apart, and before
    the first and after the last frame as far as ``minutes`` (``interval_start``)
    reach. The frames' arrival times are compared in blocks of an hour."""
    times = frames.select(F.unix_micros("received_at").alias("end"), F.lit(0).alias("_all")).where("end is not null").distinct()
    heard = running_max_before(times, ["_all"], "end", "end", "start", block_size=3_600_000_000)
    gaps = heard.where(F.col("end") - F.col("start") > silence * 1e6).select("start", "end")
    reach = minutes.agg((F.min("interval_start") * 1_000_000).alias("first"), ((F.max("interval_start") + 60) * 1_000_000).alias("last"))
    span = times.agg(F.min("end").alias("opened"), F.max("end").alias("closed")).crossJoin(reach)  # one row each
    edges = span.select(F.explode(F.array(F.struct(F.col("first").alias("start"), F.col("opened").alias("end")),
                                          F.struct(F.col("closed").alias("start"), F.col("last").alias("end")))).alias("e")).select("e.*")
    return gaps.unionByName(edges.where(F.col("start") < F.col("end")))


def seconds_per_minute(times: DataFrame) -> DataFrame:
    """How many ``seconds`` of each minute (``interval_start``) the disjoint
    ``times`` (``start``, ``end`` in microseconds) cover."""
    minute = 60_000_000
    at = times.withColumn("at", F.explode(F.sequence(F.floor(F.col("start") / minute), F.floor((F.col("end") - 1) / minute))))
    covered = F.least(F.col("end"), (F.col("at") + 1) * minute) - F.greatest(F.col("start"), F.col("at") * minute)
    return at.groupBy((F.col("at") * 60).alias("interval_start")).agg((F.sum(covered) / 1e6).alias("seconds"))

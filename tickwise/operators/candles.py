"""Candle construction, revision handling, retention, validation and the
topic wire format.

A candle is keyed by (symbol, interval_start); its ``timestamp`` text is the
emit time and orders revisions of the same key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions import json as J
from tickwise.functions.times import floor_epoch_seconds, parse_iso_time
from tickwise.schemas import CANDLE_COLUMNS, CANDLES

KEY = ["symbol", "interval_start"]
PRICE_COLUMNS = ["open", "high", "low", "close"]
VALUE_COLUMNS = ["open", "high", "low", "close", "volume"]

# Smallest history that still reproduces every feature of the newest row:
# a 60-row volatility lagged by 5 rows reaches 65 candles back.
MIN_RETAINED = 65
DEFAULT_RETAINED = 180


# ---------------------------------------------------------------- OHLCV bars

def ohlcv(trades: DataFrame, width_seconds: int = 60, order_by=("trade_time", "seq"),
          count_column: str | None = "trade_count", extra: list[Column] | None = None) -> DataFrame:
    """Per symbol and bucket of ``width_seconds``: first, highest, lowest and
    last price and summed size. First and last follow ``order_by`` (trade
    time, then an arrival number), so input order never matters.

    Expects ``symbol``, ``trade_time``, ``price``, ``size`` and the order
    columns; rows with a null in any of the first four are not used.
    ``extra`` adds aggregates computed in the same pass. The
    aggregation is partial on the map side, so only one row per bucket and
    input partition crosses the shuffle, whatever the skew between symbols.
    """
    used = trades.where(
        F.col("symbol").isNotNull() & F.col("trade_time").isNotNull()
        & F.col("price").isNotNull() & F.col("size").isNotNull()
    )
    order = F.struct(*[F.col(c) for c in order_by])
    aggs = [
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum("size").alias("volume"),
    ]
    if count_column:
        aggs.append(F.count(F.lit(1)).alias(count_column))
    aggs.extend(extra or [])
    return (
        used.withColumn("interval_start", floor_epoch_seconds(F.col("trade_time"), width_seconds))
        .groupBy("symbol", "interval_start")
        .agg(*aggs)
    )


def conform_candles(df: DataFrame) -> DataFrame:
    """Cast to the candle schema and keep exactly its ten columns."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in CANDLES.fields])


def candle_records(bars: DataFrame, source: str, emit_time: Column | None = None,
                   granularity: str = "1m") -> DataFrame:
    """Decorate bars as ten-field candle records: emit time text, source and
    granularity. ``emit_time`` is a timestamp column (an injected clock)."""
    stamp = emit_time if emit_time is not None else F.current_timestamp()
    text = F.date_format(stamp, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    return bars.select(
        text.alias("timestamp"), "symbol", "interval_start", *VALUE_COLUMNS,
        F.lit(source).alias("source"), F.lit(granularity).alias("granularity"),
    )


# ------------------------------------------------------- revisions and upsert

def versions(archive: DataFrame | None = None, topic_records: DataFrame | None = None) -> DataFrame:
    """Stack archive rows and decoded topic records as candidate versions.

    Adds the ordering columns of the winner rule: parsed emit time, a source
    rank (topic records beat archive rows on equal time) and the record's
    (partition, offset). Rows with a null key are dropped.
    """
    parts = []
    if archive is not None:
        parts.append(archive.select(
            *CANDLE_COLUMNS, F.lit(0).alias("_src"),
            F.lit(None).cast("int").alias("_part"), F.lit(None).cast("long").alias("_off"),
        ))
    if topic_records is not None:
        parts.append(topic_records.select(
            *CANDLE_COLUMNS, F.lit(1).alias("_src"),
            F.col("partition").alias("_part"), F.col("offset").alias("_off"),
        ))
    if not parts:
        raise ValueError("versions() needs at least one input")
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    return (
        stacked.where(F.col("symbol").isNotNull() & F.col("interval_start").isNotNull())
        .withColumn("_emit", parse_iso_time(F.col("timestamp")))
    )


def winner_order(total: bool = True) -> list[Column]:
    """Latest emit time first (unparseable oldest); then topic over archive,
    the greater (partition, offset), the greater close, then volume. With
    ``total`` versions still tied are ordered by their remaining values, so
    the picked row never depends on input order; without it (enough when
    only close and volume are used afterwards) fewer columns are read."""
    ranked = ("_emit", "_src", "_part", "_off", "close", "volume")
    if total:
        ranked += ("open", "high", "low", "source", "granularity", "timestamp")
    return [F.col(c).desc_nulls_last() for c in ranked]


def latest_versions(candidates: DataFrame) -> DataFrame:
    """One row per key: the winner among ``versions()`` rows.

    ``row_number() == 1`` plans as a WindowGroupLimit on both sides of the
    shuffle, so each map task forwards at most one row per key.
    """
    w = Window.partitionBy(*KEY).orderBy(*winner_order())
    return (
        candidates.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .select(*CANDLE_COLUMNS)
    )


def latest_versions_with_order(candidates: DataFrame) -> DataFrame:
    """Like ``latest_versions`` but keeping the winner-rule columns, so the
    result can itself be merged again later."""
    w = Window.partitionBy(*KEY).orderBy(*winner_order())
    return (
        candidates.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .select(*CANDLE_COLUMNS, "_src", "_part", "_off")
    )


def upsert_candles(archive: DataFrame, topic_records: DataFrame) -> DataFrame:
    """Merge decoded topic records into the archive, latest revision wins."""
    return latest_versions(versions(archive, topic_records))


def dedupe_archive(archive: DataFrame) -> DataFrame:
    """The archive alone reduced to one winner per key."""
    return latest_versions(versions(archive, None))


def retain_recent(candles: DataFrame, n: int = DEFAULT_RETAINED) -> DataFrame:
    """Newest ``n`` candles per symbol. Values below ``MIN_RETAINED`` are
    refused: the newest feature row could no longer be rebuilt exactly."""
    if n < MIN_RETAINED:
        raise ValueError(f"retained history must be at least {MIN_RETAINED} candles, got {n}")
    # Spark plans the rank filter as a partial top-n per symbol before the
    # shuffle (WindowGroupLimit, for n up to the optimizer's
    # windowGroupLimitThreshold), so a hot symbol sends at most n rows per
    # map task instead of its whole history.
    w = Window.partitionBy("symbol").orderBy(F.col("interval_start").desc())
    return (
        candles.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") <= n)
        .drop("_rank")
    )


# ----------------------------------------------------------------- validation

def _flag(condition: Column, name: str) -> Column:
    return F.when(F.coalesce(condition, F.lit(False)), F.lit(name))


def candle_problems(candles: DataFrame) -> Column:
    """Comma-joined names of the candle rules a row breaks, in fixed order."""
    c = F.col
    lo, hi, op, cl = c("low"), c("high"), c("open"), c("close")
    checks = [
        _flag(c("symbol").isNull() | c("interval_start").isNull(), "null_key"),
        _flag(F.pmod(c("interval_start"), F.lit(60)) != 0, "bad_minute"),
        _flag(F.greatest(*[c(x).isNull() for x in VALUE_COLUMNS]), "null_value"),
        _flag(F.greatest(*[F.coalesce(c(x) <= 0, F.lit(False)) for x in PRICE_COLUMNS]), "non_positive_price"),
        _flag(F.greatest(*[F.coalesce(x, F.lit(False)) for x in (lo > op, lo > cl, hi < op, hi < cl)]), "bad_range"),
        _flag(c("volume") < 0, "negative_volume"),
        _flag(parse_iso_time(c("timestamp")).isNull(), "bad_time"),
        _flag(~F.coalesce(c("granularity") == F.lit("1m"), F.lit(False)), "bad_granularity"),
    ]
    return F.array_join(F.array_compact(F.array(*checks)), ",")


def invalid_candles(candles: DataFrame) -> DataFrame:
    """Every row that breaks at least one rule, with the rules it breaks."""
    return (
        candles.select("symbol", "interval_start", "timestamp", candle_problems(candles).alias("problems"))
        .where(F.col("problems") != "")
    )


# ----------------------------------------------------------- topic wire format

def encode_candle_records(candles: DataFrame) -> DataFrame:
    """Topic records: the symbol as UTF-8 key and the ten-field candle as a
    JSON value (null fields omitted; doubles written so they round-trip)."""
    keyed = candles.where(F.col("symbol").isNotNull() & F.col("interval_start").isNotNull())
    value = F.to_json(F.struct(*[F.col(c) for c in CANDLE_COLUMNS]))
    return keyed.select(
        F.encode(F.col("symbol"), "UTF-8").alias("key"),
        F.encode(value, "UTF-8").alias("value"),
        "symbol", "interval_start",
    )


def decode_candle_topic(topic: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Topic rows -> typed candle rows plus a ``reason`` column that is null
    for accepted records and names the problem otherwise.

    A record is usable when its value is UTF-8 JSON holding an object with a
    string ``symbol`` and an integer ``interval_start`` (or a string of one).
    Prices and volume accept JSON numbers or numeric strings; the key is
    ignored. Nothing is deduplicated. Columns of ``topic`` named in ``keep``
    stay beside the decoded ones.
    """
    text = F.col("value").cast("string")
    v = J.parse(F.when(F.is_valid_utf8(text), text))
    decoded = topic.select(
        "partition", "offset", *keep,
        v.alias("_v"),
    ).select(
        "partition", "offset", *keep,
        J.get(F.col("_v"), "$.timestamp", "string").alias("timestamp"),
        J.get_string(F.col("_v"), "$.symbol").alias("symbol"),
        J.get_integer(F.col("_v"), "$.interval_start").alias("interval_start"),
        *[J.get_number(F.col("_v"), f"$.{c}").alias(c) for c in VALUE_COLUMNS],
        J.get(F.col("_v"), "$.source", "string").alias("source"),
        J.get(F.col("_v"), "$.granularity", "string").alias("granularity"),
        J.is_object(F.col("_v")).alias("_obj"),
    )
    reason = (
        F.when(~F.col("_obj"), F.lit("not_json_object"))
        .when(F.col("symbol").isNull(), F.lit("bad_symbol"))
        .when(F.col("interval_start").isNull(), F.lit("bad_interval_start"))
    )
    return decoded.select(
        "partition", "offset", *keep, *CANDLE_COLUMNS,
        parse_iso_time(F.col("timestamp")).alias("emit_time"),
        reason.alias("reason"),
    )


def accepted_records(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNull()).drop("reason")


def rejected_records(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNotNull()).select("partition", "offset", "reason")

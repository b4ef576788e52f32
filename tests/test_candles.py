"""Candle wire format, upsert laws, retention and validation."""

import pytest
from pyspark.sql import functions as F

from tickwise.operators import candles as C
from tickwise.plans import market
from tickwise.schemas import CANDLE_COLUMNS, CANDLE_TOPIC


def rows(df):
    return sorted((tuple(r) for r in df.select(*CANDLE_COLUMNS).collect()),
                  key=lambda t: tuple((v is None, repr(v)) for v in t))


def test_encode_then_decode_is_lossless(spark, odd):
    archive = market.archive(spark, odd).where(F.col("symbol").isNotNull() & F.col("interval_start").isNotNull())
    encoded = C.encode_candle_records(archive).select(
        "key", "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"))
    decoded = C.accepted_records(C.decode_candle_topic(encoded.select(*CANDLE_TOPIC.fieldNames())))
    assert rows(decoded) == rows(archive)


def test_upsert_laws(spark, small):
    once = rows(market.upsert_candles(spark, small))
    archive = market.archive(spark, small)
    topic = market.topic_records(spark, small)
    doubled = C.upsert_candles(archive.unionByName(archive.limit(50)), topic.unionByName(topic.limit(50)))
    assert rows(doubled) == once
    keys = [(r[1], r[2]) for r in once]
    assert len(keys) == len(set(keys))


def test_history_snapshot_refuses_short_retention_and_is_idempotent(spark, small):
    with pytest.raises(ValueError):
        market.history_snapshot_update(spark, small, n=64)
    snap = market.history_snapshot_update(spark, small, n=70)
    again = C.retain_recent(C.upsert_candles(snap, market.topic_records(spark, small)), 70)
    assert rows(again) == rows(snap)


def test_invalid_candle_rules(spark):
    bad = spark.createDataFrame([
        ("2024-01-01T00:00:00Z", "A", 61, 1.0, 0.5, 2.0, 1.0, -1.0, "s", "5m"),
        (None, None, 60, None, 1.0, 1.0, 1.0, 1.0, "s", "1m"),
        ("2024-01-01T00:00:00+00:00", "A", 120, 1.0, 1.0, 1.0, 1.0, 1.0, "s", "1m"),
    ], ", ".join(f"{c} {t}" for c, t in zip(CANDLE_COLUMNS, ["string", "string", "bigint"] + ["double"] * 5 + ["string"] * 2)))
    got = [r.problems for r in C.invalid_candles(bad).collect()]
    assert got == ["bad_minute,bad_range,negative_volume,bad_granularity", "null_key,null_value,bad_time"]


def test_candle_laws(spark, small):
    bars = market.trade_candles(spark, small)
    assert bars.where((F.col("low") > F.least("open", "close")) | (F.col("high") < F.greatest("open", "close"))).count() == 0
    hourly = market.hourly_trade_candles(spark, small)
    total = bars.agg(F.sum("volume")).first()[0]
    assert hourly.agg(F.sum("volume")).first()[0] == pytest.approx(total, rel=1e-12)

"""Streams fed one file per trigger must end where the batch jobs are, and
a restart from the checkpoint must not add or lose anything."""

import os

import pytest
from pyspark.sql import functions as F

from oracle import _missing
from tickwise.plans import feed, market
from tickwise.streaming import candles as SC
from tickwise.streaming import tables as ST


def split_table(spark, source_dir, name, target, parts, order):
    """Land a table as ``parts`` files in ``order`` (its arrival order)."""
    import pyarrow.parquet as pq

    table = pq.read_table(f"{source_dir}/{name}.parquet").sort_by(order)
    (target / f"{name}.parquet").mkdir(parents=True)
    size = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * size, size), f"{target}/{name}.parquet/{i + 1:03d}.parquet")
    return str(target)


def keyed(df, key):
    return {tuple(r[k] for k in key): r for r in df.collect()}


def assert_same_rows(got, want, key):
    g, w = keyed(got, key), keyed(want, key)
    assert g.keys() == w.keys()
    for k, row in w.items():
        for c in want.columns:
            a, b = g[k][c], row[c]
            if isinstance(b, float) and not _missing(b):
                assert a == pytest.approx(b, rel=1e-9), (k, c, a, b)
            else:
                assert (_missing(a) and _missing(b)) or a == b, (k, c, a, b)


def test_trade_candle_stream_equals_batch(spark, small, tmp_path):
    landed = split_table(spark, small, "trades", tmp_path / "in", 4, "seq")
    folder = str(tmp_path / "job")
    got = SC.stream_trade_candles_job(spark, landed, folder, 0, max_files_per_trigger=1)
    batch = market.trade_candles(spark, small)
    horizon = spark.read.parquet(f"{small}/trades.parquet").agg(F.max(F.unix_seconds("trade_time"))).first()[0]
    assert_same_rows(got, batch.where(F.col("interval_start") + 60 <= horizon), ["symbol", "interval_start"])
    again = SC.stream_trade_candles_job(spark, landed, folder, 0, max_files_per_trigger=1)
    assert again.count() == got.count()
    late = spark.read.parquet(f"{folder}/late_counts").agg(F.sum("late_trades")).first()[0]
    assert late is not None


def test_feed_candle_stream_equals_batch(spark, small, tmp_path):
    landed = split_table(spark, small, "feed_frames", tmp_path / "in", 3, "frame_offset")
    got = SC.stream_feed_candles_job(spark, landed, str(tmp_path / "job"), max_files_per_trigger=1)
    assert_same_rows(got, feed.feed_to_candle_topic(spark, small), ["symbol", "interval_start"])


def test_upsert_stream_equals_batch(spark, small, tmp_path):
    landed = split_table(spark, small, "candle_topic", tmp_path / "in", 3, "offset")
    import shutil
    shutil.copy(f"{small}/candles.parquet", f"{landed}/candles.parquet")
    got = ST.stream_upsert_candles_job(spark, landed, str(tmp_path / "job"), max_files_per_trigger=1)
    assert_same_rows(got, market.upsert_candles(spark, small), ["symbol", "interval_start"])


def test_decode_stream_equals_batch_and_survives_restart(spark, small, tmp_path):
    landed = split_table(spark, small, "feed_frames", tmp_path / "in", 3, "frame_offset")
    folder = str(tmp_path / "job")
    got = ST.stream_decode_feed_trades_job(spark, landed, folder, max_files_per_trigger=1)
    want = feed.decode_feed_frames(spark, small)
    key = ["frame_offset", "event_pos", "trade_pos"]
    assert_same_rows(got, want, key)
    again = ST.stream_decode_feed_trades_job(spark, landed, folder, max_files_per_trigger=1)
    assert again.count() == want.count()


def test_streams_read_tables_stored_as_folders(spark, small, tmp_path):
    for name in ("trades", "candle_topic", "feed_frames", "candles"):
        spark.read.parquet(f"{small}/{name}.parquet").repartition(3).write.parquet(str(tmp_path / "in" / f"{name}.parquet"))
    landed = str(tmp_path / "in")
    got = ST.stream_upsert_candles_job(spark, landed, str(tmp_path / "upsert"))
    assert_same_rows(got, market.upsert_candles(spark, small), ["symbol", "interval_start"])
    trades = ST.stream_decode_feed_trades_job(spark, landed, str(tmp_path / "decode"))
    assert trades.count() == feed.decode_feed_frames(spark, small).count()
    candles = SC.stream_feed_candles_job(spark, landed, str(tmp_path / "feed"))
    assert_same_rows(candles, feed.feed_to_candle_topic(spark, small), ["symbol", "interval_start"])
    assert SC.stream_trade_candles_job(spark, landed, str(tmp_path / "trades")).count() > 0


def test_first_batch_that_closes_no_minute(spark, tmp_path):
    # A made-up feed: one heartbeat and no trade yet.
    beat = ('{"channel":"heartbeats","events":[{"current_time":"2026-03-02 00:01:00 +0000 UTC","heartbeat_counter":1}]}')
    spark.sql(f"select 0L frame_offset, timestamp'2026-03-02 00:01:00' received_at, '{beat}' value").write.parquet(
        str(tmp_path / "in" / "feed_frames.parquet"))
    got = SC.stream_feed_candles_job(spark, str(tmp_path / "in"), str(tmp_path / "job"))
    assert got.count() == 0

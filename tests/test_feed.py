"""Feed frames: a hand-built session of frames, heartbeat clocks, and a
plain-Python decoder compared with the Spark one on the odd tables."""

import datetime as dt
import json
import math
import re

import pytest
from pyspark.sql import functions as F

from tickwise.functions.times import parse_heartbeat_time
from tickwise.plans import feed
from tickwise.schemas import FEED_FRAMES

T0 = 1_704_067_200  # 2024-01-01 00:00:00 UTC


def trade(symbol, clock, price, size, tid):
    return {"trade_id": str(tid), "product_id": symbol, "price": str(price), "size": str(size),
            "side": "BUY", "time": f"2024-01-01T{clock}Z"}


def frames_table(spark, tmp_path):
    # Made-up frames: trades, an out-of-order trade, other channels, a broken
    # frame, heartbeats that close minutes and a late trade.
    frames = [
        {"channel": "market_trades", "events": [{"type": "update", "trades": [
            trade("AAA", "00:00:05", 100, 1, 1), trade("AAA", "00:00:40", 105, 2, 2), trade("BBB", "00:00:10", 10, 5, 3)]}]},
        {"channel": "market_trades", "events": [{"type": "update", "trades": [trade("AAA", "00:00:20", 98, 0.5, 4)]}]},
        {"channel": "subscriptions", "events": []},
        "{bad",
        {"channel": "heartbeats", "events": [{"current_time": "2024-01-01 00:00:59.999999999 +0000 UTC m=+1.0"}]},
        {"channel": "market_trades", "events": [{"type": "update", "trades": [trade("AAA", "00:01:00", 106, 1, 5)]}]},
        {"channel": "heartbeats", "events": [{"current_time": "2024-01-01 00:01:00 +0000 UTC"}]},
        {"channel": "market_trades", "events": [{"type": "update", "trades": [trade("AAA", "00:00:50", 99, 4, 6)]}]},
        {"channel": "heartbeats", "events": [{"current_time": "2024-01-01 00:02:00 +0000 UTC"}]},
    ]
    rows = [(i + 1, dt.datetime(2024, 1, 1, 0, 3), f if isinstance(f, str) else json.dumps(f))
            for i, f in enumerate(frames)]
    rows.append(rows[0])  # a stored copy of frame 1
    path = tmp_path / "frames"
    path.mkdir()
    spark.createDataFrame(rows, FEED_FRAMES).coalesce(1).write.parquet(str(path / "feed_frames.parquet"))
    return str(path)


def test_collector_candles(spark, tmp_path):
    tables = frames_table(spark, tmp_path)
    got = {(r.symbol, r.interval_start): r for r in feed.feed_to_candle_topic(spark, tables).collect()}
    aaa = got[("AAA", T0)]
    assert (aaa.open, aaa.high, aaa.low, aaa.close, aaa.volume) == (100.0, 105.0, 98.0, 99.0, 7.5)
    bbb = got[("BBB", T0)]
    assert (bbb.open, bbb.close, bbb.volume) == (10.0, 10.0, 5.0)
    assert got[("AAA", T0 + 60)].volume == 1.0
    assert {r.source for r in got.values()} == {"tradefeed-ws"}


def test_late_trade_and_quarantine(spark, tmp_path):
    tables = frames_table(spark, tmp_path)
    late = feed.late_trade_repair(spark, tables).collect()
    assert [(r.symbol, r.interval_start, r.late_trades, r.late_volume, r.close) for r in late] == [
        ("AAA", T0, 1, 4.0, 99.0)]
    bad = {r.frame_offset: r.reason for r in feed.quarantine_bad_frames(spark, tables).collect()}
    assert bad == {4: "unparseable"}
    health = feed.feed_quality_summary(spark, tables).collect()[0]
    assert (health.frames, health.unparseable, health.trade_frames, health.heartbeat_frames,
            health.other_frames, health.accepted_trades, health.late_trades) == (9, 1, 4, 3, 1, 6, 1)


@pytest.mark.parametrize("text, want", [
    ("2024-01-01 00:01:00.123456789 +0000 UTC m=+91.5", dt.datetime(2024, 1, 1, 0, 1, 0, 123456)),
    ("2024-01-01 00:01:00 +0000 UTC", dt.datetime(2024, 1, 1, 0, 1, 0)),
    ("2024-01-01 02:01:00.5 +0200", dt.datetime(2024, 1, 1, 0, 1, 0, 500000)),
    ("junk", None),
])
def test_heartbeat_clock(spark, text, want):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_heartbeat_time(F.col("t")).alias("x")).first().x == want


ISO = re.compile(r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})$")


def python_trades(frames):
    """Plain-Python reading of the acceptance rules, for comparison."""
    out = []
    for offset, value in frames.items():
        try:
            doc = json.loads(value)
        except ValueError:
            continue
        if not isinstance(doc, dict) or doc.get("channel") != "market_trades":
            continue
        events = doc.get("events")
        for e_pos, event in enumerate(events if isinstance(events, list) else []):
            trades = event.get("trades") if isinstance(event, dict) else None
            for t_pos, t in enumerate(trades if isinstance(trades, list) else []):
                if not isinstance(t, dict) or not isinstance(t.get("product_id"), str):
                    continue
                m = ISO.match(t["time"]) if isinstance(t.get("time"), str) else None
                try:
                    price, size = float(t.get("price")), float(t.get("size"))
                except (TypeError, ValueError):
                    continue
                if m is None or not (math.isfinite(price) and math.isfinite(size)) or isinstance(t.get("price"), bool):
                    continue
                out.append((offset, e_pos, t_pos, t["product_id"], price, size))
    return sorted(out)


def test_decoder_matches_python(spark, odd):
    frames = {r.frame_offset: r.value for r in spark.read.parquet(f"{odd}/feed_frames.parquet").collect()}
    got = sorted((r.frame_offset, r.event_pos, r.trade_pos, r.symbol, r.price, r.size)
                 for r in feed.decode_feed_frames(spark, odd).collect())
    assert got == python_trades(frames)


def test_text_frames_and_result_time_round_trip(spark, tmp_path):
    from tickwise.functions.times import format_result_time, parse_result_time
    from tickwise.operators import feed as FD
    from tickwise.sources.feed import read_feed

    (tmp_path / "frames.txt").write_text(
        json.dumps({"channel": "market_trades", "events": [{"trades": [trade("AAA", "00:00:05", 1, 1, 1)]}]})
        + "\n{broken\n")
    frames = FD.classify_frames(read_feed(spark, str(tmp_path / "frames.txt"), fmt="text"))
    assert sorted(r.channel or "" for r in frames.collect()) == ["", "market_trades"]
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 0, 0, 1, 500000),)], "t timestamp")
    back = df.select(parse_result_time(format_result_time(F.col("t"))).alias("x")).first().x
    assert back == dt.datetime(2024, 1, 1, 0, 0, 1, 500000)


def test_collector_publishes_ordered_keyed_records(spark, tmp_path):
    from tickwise.operators import candles as C
    from tickwise.sources.topic import published_records

    tables = frames_table(spark, tmp_path)
    result = feed.run_collector(spark, tables, str(tmp_path / "out"), run_id="r1")
    assert result == {"published": 3, "late_trades": 1}
    landed = published_records(spark, str(tmp_path / "out" / "topic"))
    assert {bytes(r.key).decode() for r in landed.collect()} == {"AAA", "BBB"}
    decoded = C.accepted_records(C.decode_candle_topic(landed)).collect()
    assert all(r.emit_time is not None and r.source == "tradefeed-ws" for r in decoded)
    quarantined = spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()
    assert [(r.frame_offset, r.reason) for r in quarantined] == [(4, "unparseable")]


def test_incomplete_candles_equal_a_plain_walk_over_arrivals(spark, odd, small):
    for tables in (odd, small):
        frames = spark.read.parquet(f"{tables}/feed_frames.parquet")
        times = sorted({r[0] for r in frames.select(F.unix_micros("received_at")).collect()})
        bars = {(r.symbol, r.interval_start): r for r in feed.feed_to_candle_topic(spark, tables).collect()}
        counts = {}
        for r in feed.decode_feed_frames(spark, tables).select("symbol", F.unix_seconds("trade_time").alias("t")).collect():
            counts[r.symbol, r.t // 60 * 60] = counts.get((r.symbol, r.t // 60 * 60), 0) + 1
        for silence in (30, 60):
            gaps = [(a, b) for a, b in zip([-10**18, *times], [*times, 10**18]) if b - a > silence * 10**6]
            want = {}
            for (symbol, minute), bar in bars.items():
                lo, hi = minute * 10**6, (minute + 60) * 10**6
                silent = sum(max(0, min(b, hi) - max(a, lo)) for a, b in gaps)
                if silent:
                    want[symbol, minute] = (silent / 1e6, counts[symbol, minute], bar.volume)
            found = feed.incomplete_feed_candles(spark, tables, silence).collect()
            assert {(r.symbol, r.interval_start): (r.silent_seconds, r.trade_count) for r in found} == {
                k: v[:2] for k, v in want.items()}
            assert all(r.volume == pytest.approx(want[r.symbol, r.interval_start][2]) for r in found)

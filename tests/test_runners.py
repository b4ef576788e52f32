"""Runners that write: snapshots, quarantine tables and in-place rewrites."""

from pyspark.sql import functions as F

from tickwise.plans import feed, market, results
from tickwise.schemas import PREDICTIONS


def test_upsert_and_history_snapshots(spark, small, tmp_path):
    path = market.run_upsert(spark, small, str(tmp_path / "table"), str(tmp_path / "q"), "r1")
    assert spark.read.parquet(path).count() == market.upsert_candles(spark, small).count()
    assert spark.read.parquet(str(tmp_path / "q")).count() == market.topic_decoded(spark, small).where(
        F.col("reason").isNotNull()).count()
    base = str(tmp_path / "history")
    first = market.run_history_update(spark, small, base, n=100)
    second = market.run_history_update(spark, small, base, n=100)
    assert first != second
    assert sorted(map(tuple, spark.read.parquet(first).collect()), key=str) == sorted(
        map(tuple, spark.read.parquet(second).collect()), key=str)


def test_validation_and_late_repair_runners(spark, small, tmp_path):
    market.run_candle_validation(spark, small, str(tmp_path / "bad"), "r1")
    market.run_candle_validation(spark, small, str(tmp_path / "bad"), "r1")
    assert spark.read.parquet(str(tmp_path / "bad")).count() == market.invalid_candles(spark, small).count()
    path = feed.run_late_trade_repair(spark, small, str(tmp_path / "candles"))
    repaired = {(r.symbol, r.interval_start): r.volume for r in feed.late_trade_repair(spark, small).collect()}
    table = {(r.symbol, r.interval_start): r.volume for r in spark.read.parquet(path).collect()}
    assert all(table[k] == v for k, v in repaired.items())


def test_sink_rewrite_keeps_one_row_per_batch_key(spark, small, tmp_path):
    sink = str(tmp_path / "sink")
    preds = spark.read.schema(PREDICTIONS).parquet(f"{small}/predictions.parquet")
    preds.write.partitionBy("batch_id").parquet(sink)
    rewritten = results.rewrite_deduped_sink(spark, sink)
    after = spark.read.schema(PREDICTIONS).parquet(sink)
    assert after.groupBy("batch_id", "symbol", "interval_start").count().where("count > 1").count() == 0
    assert after.count() == results.dedupe_replayed_predictions(spark, small).count()
    assert rewritten > 0 and results.rewrite_deduped_sink(spark, sink) == 0

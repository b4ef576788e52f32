"""Jobs with side effects: rerunning replaces their output instead of
adding to it, and the live stream resumes from its checkpoint."""

import datetime as dt

from pyspark.sql import functions as F

from tickwise.functions.times import parse_result_time
from tickwise.plans import backfill, market
from tickwise.schemas import PREDICTIONS


def test_backfill_rerun_replaces_its_rows(spark, small, tmp_path):
    out = str(tmp_path / "backfill")
    now = dt.datetime(2026, 3, 20)
    first = backfill.run_backfill(spark, small, out, run_id="r1", batch_id=7, now=now)
    second = backfill.run_backfill(spark, small, out, run_id="r1", batch_id=7, now=now)
    stored = spark.read.parquet(f"{out}/predictions.parquet")
    assert first == second
    assert stored.count() == first["message_count"] == market.upsert_candles(spark, small).count()
    assert spark.read.parquet(f"{out}/batch_log.parquet").count() == 1
    history = spark.read.parquet(f"{out}/history/v000002")
    assert history.groupBy("symbol").count().agg(F.max("count")).first()[0] <= 180


def test_stored_predictions_have_the_declared_form_in_any_time_zone(spark, small, tmp_path, monkeypatch):
    import time

    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        noon = dt.datetime(2026, 3, 20, 12)
        backfill.run_backfill(spark, small, str(tmp_path), run_id="r1", now=noon)
    finally:
        monkeypatch.undo()
        time.tzset()
    stored = spark.read.schema(PREDICTIONS).parquet(f"{tmp_path}/predictions.parquet")
    assert [r[0] for r in stored.select("prediction_timestamp").distinct().collect()] == ["2026-03-20 12:00:00.000000"]
    times = stored.select(F.unix_micros(parse_result_time("market_timestamp")).alias("m"), "latency_seconds").where("m is not null")
    row = times.first()
    assert abs(row.latency_seconds - (noon.replace(tzinfo=dt.timezone.utc).timestamp() - row.m / 1e6)) < 1e-3

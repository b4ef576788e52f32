"""Run metrics rebuilt from logs and stored rows, on hand-built batches."""

import pytest

from tickwise.operators import metrics as MT
from tickwise.schemas import BATCH_LOG, PREDICTIONS


def prediction(run, batch, minute, latency):
    row = {c: None for c in PREDICTIONS.fieldNames()}
    row.update(run_id=run, batch_id=batch, symbol="S", interval_start=minute, close=1.0, volume=1.0,
               latency_seconds=latency, prediction_timestamp="2024-01-01 00:00:00")
    return tuple(row[c] for c in PREDICTIONS.fieldNames())


def test_running_latency_stats(spark):
    preds = spark.createDataFrame([
        prediction("r", 0, 0, 1.0), prediction("r", 0, 60, 2.0), prediction("r", 0, 120, None),
        prediction("r", 1, 180, 3.0), prediction("r", 1, 240, 4.0), prediction("r", 1, 300, 10.0),
    ], PREDICTIONS)
    got = {r.batch_id: r for r in MT.cumulative_latency_stats(preds).collect()}
    assert (got[0].avg_latency_seconds, got[0].p95_latency_seconds) == pytest.approx((1.5, 1.95))
    assert (got[1].avg_latency_seconds, got[1].p95_latency_seconds) == pytest.approx((4.0, 8.8))


def test_running_batch_time_and_totals(spark):
    log = spark.createDataFrame(
        [("r", i, None, 10.0 * (i + 1), 2, 1, ms) for i, ms in enumerate([100.0, 200.0, 300.0, 1000.0])], BATCH_LOG)
    preds = spark.createDataFrame([], PREDICTIONS)
    got = sorted(MT.run_metrics_from_batch_log(log, preds).collect(), key=lambda r: r.batch_id)
    assert [r.p95_processing_time_ms for r in got] == pytest.approx([100, 195, 290, 895])
    assert got[-1].avg_processing_time_ms == pytest.approx(400)
    assert [r.total_messages for r in got] == [2, 4, 6, 8]
    assert got[-1].throughput_msg_per_sec == pytest.approx(8 / 40.0)
    assert got[-1].avg_latency_seconds == 0.0 and got[-1].p95_latency_seconds == 0.0
    summary = MT.run_summary(log, preds).first()
    assert summary.p95_processing_time_ms == pytest.approx(895)


def test_percentile_interpolates(spark):
    preds = spark.createDataFrame([prediction("r", 0, 60 * i, v) for i, v in enumerate([1.0, 2.0, 3.0, 10.0])],
                                  PREDICTIONS)
    log = spark.createDataFrame([("r", 0, None, 1.0, 4, 0, 1.0)], BATCH_LOG)
    assert MT.run_summary(log, preds).first().p95_latency_seconds == pytest.approx(8.95)


def test_metrics_rewrite_replaces_rows(spark, tmp_path):
    log = spark.createDataFrame([("r", i, None, 1.0 + i, 1, 1, 10.0) for i in range(3)], BATCH_LOG)
    rows = MT.run_metrics_from_batch_log(log, spark.createDataFrame([], PREDICTIONS))
    path = str(tmp_path / "metrics")
    MT.write_run_metrics(rows, path)
    MT.write_run_metrics(rows, path)
    assert spark.read.parquet(path).count() == 3


def test_large_run_path_equals_window_path(spark, small):
    from tickwise.plans.results import predictions

    preds = predictions(spark, small)
    markers = preds.select("run_id", "batch_id").distinct()
    values = MT.distinct_latencies(preds)
    window = {(r.run_id, r.batch_id): r for r in MT._running_stats(markers, values, "latency_seconds", "lat").collect()}
    large = {(r.run_id, r.batch_id): r for r in MT._running_stats(
        markers, values, "latency_seconds", "lat", max_window_values=0).collect()}
    assert window.keys() == large.keys()
    for key, row in window.items():
        other = large[key]
        assert other.lat_values == row.lat_values
        assert other.avg_lat == pytest.approx(row.avg_lat, rel=1e-9)
        assert other.p95_lat == pytest.approx(row.p95_lat, rel=1e-12)

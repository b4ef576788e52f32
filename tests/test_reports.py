"""Dashboard queries on hand-built prediction rows."""

import json

from tickwise.operators import reports as R
from tickwise.plans import dashboard, quality, results
from tickwise.schemas import PREDICTIONS


def pred(symbol, minute, forecast, ptime="2024-01-01 00:00:05", run="r", risk=None):
    row = {c: None for c in PREDICTIONS.fieldNames()}
    row.update(run_id=run, batch_id=0, symbol=symbol, interval_start=minute, close=1.0, volume=1.0,
               predicted_volatility_60min=forecast, prediction_timestamp=ptime, risk_signal=risk)
    return tuple(row[c] for c in PREDICTIONS.fieldNames())


def test_latest_breaks_ties_by_minute_and_formats(spark):
    df = spark.createDataFrame([pred("A", 60, 0.0123456), pred("A", 120, 0.015625), pred("B", 60, None),
                                pred("A", 0, 0.5, ptime=None)], PREDICTIONS)
    latest = {r.symbol: r.interval_start for r in R.latest_prediction_per_symbol(df).collect()}
    assert latest == {"A": 120, "B": 60}
    text = {r.symbol: r.forecast_text for r in R.watchlist_forecasts(spark, df, ["A", "B", "C", "A"]).collect()}
    assert text == {"A": "0.01562", "B": "N/A", "C": "N/A"}
    five = spark.createDataFrame([pred("A", 60, 0.0123456)], PREDICTIONS)
    assert R.watchlist_forecasts(spark, five, ["A"]).first().forecast_text == "0.01235"


def test_risk_board_and_reband(spark):
    df = spark.createDataFrame([pred("A", 60, 0.03, risk="HIGH"), pred("B", 60, None)], PREDICTIONS)
    assert {r.symbol: r.risk_signal for r in R.risk_board(df).collect()} == {"A": "HIGH", "B": "N/A"}
    changed = {r.symbol: (r.risk_signal, r.changed) for r in R.rebanded_risk(df, high=0.05).collect()}
    assert changed == {"A": ("MEDIUM", True), "B": (None, False)}


def test_dedupe_is_idempotent(spark, small):
    from tickwise.plans.results import predictions
    once = R.dedupe_replayed(predictions(spark, small))
    twice = R.dedupe_replayed(once)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def test_risk_episodes_go_on_over_midnight(spark):
    from tickwise.operators.reports import risk_episodes

    day = 86400
    forecasts = [("A", 0, 0.005), ("A", day - 60, 0.03), ("A", day, 0.04), ("A", 2 * day, 0.025), ("A", 2 * day + 60, 0.015),
                 ("A", 3 * day, 0.03), ("a", 60, 0.001), ("A", 60, None), ("A", None, 0.5), (None, 0, 0.5)]
    rows = spark.createDataFrame(
        [("2025-01-01 00:00:00", 1, "r", *f) for f in forecasts + forecasts[:2]] + [("2024-01-01 00:00:00", 9, "r", "A", 0, 0.9)],
        "prediction_timestamp string, batch_id long, run_id string, symbol string, interval_start long, predicted_volatility_60min double")
    got = sorted(map(tuple, risk_episodes(rows).collect()), key=lambda r: (r[0], r[2]))
    assert got == [
        ("A", "LOW", 0, 0, 1, 0.005, None),
        ("A", "HIGH", day - 60, 2 * day, 3, 0.04, "LOW"),
        ("A", "MEDIUM", 2 * day + 60, 2 * day + 60, 1, 0.015, "HIGH"),
        ("A", "HIGH", 3 * day, 3 * day, 1, 0.03, "MEDIUM"),
        ("a", "LOW", 60, 60, 1, 0.001, None),
    ]


def test_refresh_returns_the_values_of_every_panel(spark, small):
    rows = dashboard.dashboard_refresh(spark, small).collect()
    shown = {}
    for panel, row in rows:
        shown.setdefault(panel, []).append(json.loads(row))
    assert set(shown) == set(dashboard.Dashboard(spark, small).panels())
    kpis = results.headline_kpis(spark, small).first().asDict()
    assert shown["headline"] == [kpis]
    assert len(shown["recent_predictions"]) == 20 and "predicted_volatility_60min" in shown["recent_predictions"][0]


def test_topic_health_counts_records_without_a_value(spark, tmp_path):
    path = str(tmp_path / "candle_topic.parquet")
    rows = [(0, 0, None, None), (0, 1, "k", None), (0, 2, "k", "{}")]
    records = spark.createDataFrame(rows, "partition int, offset long, key string, value string")
    topic = records.selectExpr("cast(key as binary) key", "cast(value as binary) value", "'candles' topic", "partition", "offset",
                               "timestamp'2025-01-01 00:10:00Z' timestamp", "0 timestampType")
    topic.write.parquet(path)
    found = quality.topic_quality_summary(spark, str(tmp_path)).first()
    assert (found.records, found.unusable, found.null_keys, found.redeliveries) == (3, 3, 1, 1)

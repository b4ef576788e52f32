"""Physical plan checks: no Python evaluation outside model-object scoring,
windows always partitioned, and projections and filters reach the scans."""

import pytest

from tickwise.plans import backfill, feed, market, quality, results

ROW_LEVEL_JOBS = [
    market.candle_features, market.trade_candles,
    market.upsert_candles, market.history_snapshot_update, feed.decode_feed_frames, feed.late_trade_repair,
    quality.topic_quality_summary, quality.redelivered_trades, results.dedupe_replayed_predictions,
    results.run_metrics_from_batch_log, backfill.forecast_vs_realized,
]


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", ROW_LEVEL_JOBS, ids=lambda f: f.__name__)
def test_jvm_only_and_partitioned_windows(spark, small, job):
    plan = physical(job(spark, small))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    for line in plan.splitlines():
        if line.strip().lstrip("+-: ").startswith("Window ["):
            assert "], [], [" not in line, line


@pytest.mark.parametrize("job", [backfill.score_with_model_objects, market.tree_model_scores, market.latest_symbol_risk],
                         ids=lambda f: f.__name__)
def test_models_score_arrow_batches(spark, small, job):
    plan = physical(job(spark, small))
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan


def test_scans_prune_columns_and_push_filters(spark, small):
    plan = physical(market.select_product_trades(spark, small))
    assert "PushedFilters: [In(symbol" in plan or "DataFilters: [symbol" in plan
    series = physical(results.latency_series(spark, small))
    scan = [line for line in series.splitlines() if "FileScan parquet" in line][0]
    columns = scan.split("FileScan parquet [", 1)[1].split("]", 1)[0].split(",")
    assert sorted(c.split("#")[0] for c in columns) == [
        "interval_start", "latency_seconds", "prediction_timestamp", "symbol"]


def test_feature_scan_reads_only_what_features_use(spark, small):
    plan = physical(market.candle_features(spark, small))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    columns = scan.split("FileScan parquet [", 1)[1].split("]", 1)[0].split(",")
    assert sorted(c.split("#")[0] for c in columns) == ["close", "interval_start", "symbol", "timestamp", "volume"]


def test_retained_history_limits_each_symbol_before_the_shuffle(spark, small):
    plan = physical(market.history_snapshot_update(spark, small)).splitlines()
    partial = [i for i, line in enumerate(plan) if "WindowGroupLimit [symbol" in line and "Partial" in line]
    assert partial, "newest-n per symbol must be cut before the exchange"
    assert "Exchange hashpartitioning(symbol" in plan[partial[0] - 1]


def test_flagship_windows_only_each_series_tail(spark, small):
    plan = physical(market.latest_symbol_risk(spark, small)).splitlines()
    semi = [i for i, line in enumerate(plan) if "LeftSemi" in line and "_day" in line]
    windows = [i for i, line in enumerate(plan) if line.strip().lstrip("+-: ").startswith("Window [")]
    # Plans print parents first: the feature windows sit above the semi join
    # that keeps only the newest days of each symbol.
    assert semi and windows and min(windows) < semi[0]


def test_feed_text_is_never_shuffled(spark, small):
    for job in (feed.decode_feed_frames, feed.parse_heartbeats, feed.rejected_trade_elements, feed.feed_to_candle_topic):
        plan = job(spark, small)._jdf.queryExecution().optimizedPlan()
        shuffled = [line for line in plan.toString().splitlines() if "Aggregate [" in line]
        assert shuffled and not any("value#" in line or "_v#" in line for line in shuffled)

"""Exact grouped quantiles against numpy, with repeats and wide ranges."""

import random

import numpy as np
import pytest

from tickwise.operators.quantiles import exact_quantiles


def test_matches_numpy(spark):
    rng = random.Random(3)
    rows = []
    for g in ["a", "b", "c"]:
        base = [rng.choice([1.0, 2.0, 2.0, 3.5]) for _ in range(300)] if g == "a" else \
            [rng.lognormvariate(0, 3) for _ in range(5000)] if g == "b" else [7.25]
        rows += [(g, v) for v in base]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r.g: (r.p50, r.p95) for r in exact_quantiles(
        df, ["g"], "x", {"p50": 0.5, "p95": 0.95}).collect()}
    for g in ["a", "b", "c"]:
        values = [v for h, v in rows if h == g]
        assert got[g][0] == pytest.approx(np.percentile(values, 50), rel=1e-12)
        assert got[g][1] == pytest.approx(np.percentile(values, 95), rel=1e-12)


def test_weights_count_repeats(spark):
    df = spark.createDataFrame([("r", 1.0, 1), ("r", 2.0, 1), ("r", 3.0, 1), ("r", 10.0, 1)], "g string, x double, w long")
    assert exact_quantiles(df, ["g"], "x", {"p95": 0.95}, weight="w").first().p95 == pytest.approx(8.95)


def test_infinite_values_and_nan_sort_last(spark):
    rows = [("a", float(v)) for v in range(6000)] + [("a", float("inf")), ("b", float("inf")), ("b", float("inf")),
                                                     ("c", 1.0), ("c", float("nan")), ("d", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r.g: (r.p50, r.top) for r in exact_quantiles(df, ["g"], "x", {"p50": 0.5, "top": 1.0}).collect()}
    assert got["a"] == (3000.0, float("inf")) and got["b"] == (float("inf"), float("inf"))
    assert np.isnan(got["c"][1]) and "d" not in got

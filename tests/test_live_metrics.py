"""Metrics kept batch by batch equal those computed from all stored rows."""

import numpy as np
import pytest

from tickwise.operators import histograms as H
from tickwise.operators.metrics import run_metrics_from_batch_log


def test_histograms_add_up_and_find_quantiles(spark):
    rng = np.random.default_rng(2)
    values = [*np.exp(rng.normal(size=900) * 3), 0.0, 0.0, *-np.exp(rng.normal(size=99))]
    rng.shuffle(values)
    frame = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)] + [(1, None), (2, float("nan")), (3, float("inf"))],
                                  "i long, x double")
    whole = H.histogram(frame, "x", "x")
    parts = H.merged(H.histogram(frame.where("i % 2 = 0"), "x", "x").unionByName(H.histogram(frame.where("i % 2 = 1"), "x", "x")))
    for q in (0.0, 0.03, 0.5, 0.95, 1.0):
        for found in (H.summary(whole, q).first(), H.summary(parts, q).first()):
            assert found.n == len(values) and found.mean == pytest.approx(np.mean(values))
            assert found.quantile == pytest.approx(np.quantile(values, q), rel=1e-3)
    one = H.summary(H.histogram(frame.where("i = 7 and x is not null"), "x", "x"), 0.95).first()
    assert one.quantile == pytest.approx(values[7], rel=1e-12)

"""Exact running quantiles against numpy over every batch prefix."""

import random

import numpy as np
import pytest

from tickwise.operators.running_quantiles import running_quantile


def test_running_p95_matches_numpy(spark):
    rng = random.Random(11)
    rows = []
    for run in ["r1", "r2"]:
        for batch in range(0, 40, 3 if run == "r1" else 1):
            for _ in range(rng.randrange(0, 6)):
                rows.append((run, batch, float(rng.choice([rng.random() * 100, 7.0, 7.0, 42.5])), 1))
    values = spark.createDataFrame(rows, "run_id string, batch_id long, value double, freq long")
    markers = spark.createDataFrame(sorted({(r, b) for r, b, _, _ in rows} | {("r2", 100), ("r3", 1)}),
                                    "run_id string, batch_id long")
    got = {(r.run_id, r.batch_id): (r.n, r.quantile) for r in running_quantile(values, markers, 0.95).collect()}
    for (run, batch), (n, quantile) in got.items():
        seen = [v for r, b, v, _ in rows if r == run and b <= batch]
        assert n == len(seen)
        if seen:
            assert quantile == pytest.approx(np.percentile(seen, 95), rel=1e-12), (run, batch)
        else:
            assert quantile is None

"""Trained models: node rows that score as they were fitted, holdouts, errors."""

import datetime as dt
import math

import numpy as np
import pytest
from tickwise.operators.training import TreeParameters, split_holdout, train_trees
from tickwise.plans import models
from tickwise.schemas import FEATURE_COLUMNS

COLUMNS = "symbol string, series_pos long, " + ", ".join(f"{c} double" for c in FEATURE_COLUMNS) + ", target double"


def boosted(x, y, p):
    """Forecasts for ``x`` by the same trees, grown on all rows in memory."""
    x = x.astype(np.float32)
    out = np.full(len(y), y.mean())
    cuts = [sorted(set(np.quantile(x[:, j], np.arange(1, p.bins) / p.bins, method="inverted_cdf"))) for j in range(x.shape[1])]

    def grow(rows, depth):
        error = y[rows] - out[rows]

        def weight(e):
            return e.sum() / (len(e) + p.smoothing)

        best = None
        for j, edges in enumerate(cuts):
            for cut in edges if depth else []:
                left = x[rows, j] < cut
                if min(left.sum(), (~left).sum()) >= p.least_rows:
                    gain = sum(e.sum() * weight(e) for e in (error[left], error[~left])) - error.sum() * weight(error)
                    if gain > 0 and (best is None or gain > best[0]):
                        best = gain, left
        if best is None:
            return [(rows, p.rate * weight(error))]
        return grow(rows[best[1]], depth - 1) + grow(rows[~best[1]], depth - 1)

    for _ in range(p.trees):
        for rows, value in grow(np.arange(len(y)), p.depth):
            out[rows] += value
    return out


def test_no_examples_give_no_models(spark):
    assert train_trees(spark.createDataFrame([], COLUMNS), parameters=TreeParameters(trees=1)).count() == 0


def test_holdout_is_the_last_share_and_training_targets_end_before_it(spark):
    positions = {"a": [1, 2, 5, 6, 7, 8, 9, 20, 21, 22, 30], "b": [4, 5], "c": list(range(100, 20_000))}
    rows = spark.createDataFrame([(s, p) for s, ps in positions.items() for p in ps], "symbol string, series_pos long")
    got = {(r.symbol, r.series_pos): r.part for r in split_holdout(rows, ahead=3).collect()}
    for symbol, ps in positions.items():
        held = ps[len(ps) - len(ps) // 5:]
        for p in ps:
            part = "holdout" if p in held[:1] or (held and p >= held[0]) else "train" if not held or p + 3 < held[0] else None
            assert got[symbol, p] == part

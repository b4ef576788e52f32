"""Drift and explanations against plain versions that look at every value."""

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest

from tickwise.operators import drift
from tickwise.operators.drift import distance_from_earlier_days
from tickwise.plans import monitoring
from tickwise.schemas import FEATURE_COLUMNS


def test_distance_of_small_sets(spark):
    day = lambda n: dt.date(2026, 1, n)
    rows = [("a", day(1), 2.0), ("a", day(1), 3.0), ("a", day(9), 1.0), ("a", day(9), 2.0), ("b", day(9), 1.0)]
    found = distance_from_earlier_days(spark.createDataFrame(rows, "series string, day date, value double"))
    assert [tuple(r) for r in found.collect()] == [("a", day(9), 2, 2, 0.5)]
    assert distance_from_earlier_days(spark.createDataFrame(rows[:0], "series string, day date, value double")).count() == 0


def test_tasks_grow_with_the_values_compared(spark, monkeypatch):
    rows = [("a", dt.date(2026, 1, 1 + i % 4), float(i * 7 % 40)) for i in range(40)]
    values = spark.createDataFrame(rows, "series string, day date, value double")
    want = sorted(map(tuple, distance_from_earlier_days(values).collect()))
    monkeypatch.setattr(drift, "TASK_ROWS", 10)
    shared = distance_from_earlier_days(values)
    assert len(want) == 3 and sorted(map(tuple, shared.collect())) == want
    assert shared.rdd.getNumPartitions() == 9  # 40 values on two levels


@pytest.mark.parametrize("which", ["small", "odd"])
def test_drift_equals_comparing_all_values(spark, request, which):
    tables = request.getfixturevalue(which)
    days = defaultdict(lambda: defaultdict(list))
    for r in monitoring.merged_series(spark, tables).collect():
        if r.interval_start is None:
            continue
        for c in FEATURE_COLUMNS:
            if r[c] is not None and math.isfinite(r[c]):
                days[r.symbol, c][dt.date(1970, 1, 1) + dt.timedelta(seconds=r.interval_start)].append(round(r[c], 9))
    want = {}
    for (symbol, feature), own in days.items():
        earlier = []
        for day in sorted(own):
            if earlier:
                at = np.unique([*own[day], *earlier])
                share = [np.searchsorted(np.sort(v), at, "right") / len(v) for v in (own[day], earlier)]
                want[symbol, day, feature] = (len(own[day]), len(earlier), np.abs(share[0] - share[1]).max())
            earlier += own[day]
    found = {(r.symbol, r.day, r.feature): (r.day_values, r.earlier_values, r.distance)
             for r in monitoring.feature_drift(spark, tables).collect()}
    assert found.keys() == want.keys() and (want or which == "small")  # a day per symbol there
    assert all(found[k] == pytest.approx(want[k], abs=1e-9) for k in want)


def paths(nodes, row):
    """Per tree, the nodes that a row passes from the root to its leaf."""
    for tree in sorted(nodes):
        path = [nodes[tree][0]]
        while path[-1]["leaf_value"] is None:
            node = path[-1]
            left = np.float32(row[node["feature"]]) < np.float32(node["threshold"])
            path.append(nodes[tree][node["left_id" if left else "right_id"]])
        yield tree, path

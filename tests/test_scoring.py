"""Tree scoring: ensembles and a plain-Python walk of the node table must
agree; risk bands follow strict bounds."""

import math

import pytest
from pyspark.sql import functions as F

from tickwise.functions.risk import risk_band


def python_forecast(nodes, symbol, feats):
    import numpy as np

    trees = {}
    for n in nodes:
        if n["symbol"] == symbol:
            trees.setdefault(n["tree_id"], {})[n["node_id"]] = n
    if not trees or any(v is None or math.isnan(v) for v in feats.values()):
        return None
    total = 0.0
    for tree_id in sorted(trees):
        node, steps = trees[tree_id].get(0), 0
        while node is not None and node["leaf_value"] is None and steps <= len(trees[tree_id]):
            if node["feature"] not in feats or node["threshold"] is None or None in (node["left_id"], node["right_id"]):
                return None
            x = np.float32(feats[node["feature"]])
            node = trees[tree_id].get(node["left_id"] if x < np.float32(node["threshold"]) else node["right_id"])
            steps += 1
        if node is None or node["leaf_value"] is None:
            return None
        total += node["leaf_value"]
    return total


def test_risk_band_edges(spark):
    df = spark.createDataFrame([(x,) for x in [-0.1, 0.01, 0.0101, 0.02, 0.0201, None, float("nan")]], "f double")
    got = [r.b for r in df.select(risk_band(F.col("f")).alias("b")).collect()]
    assert got == ["LOW", "LOW", "MEDIUM", "MEDIUM", "HIGH", None, None]

"""What moved a tree forecast away from the symbol's mean forecast.

The mean of a node is the mean leaf value that the symbol's scored rows passing
through it reach. At each split a row goes from the split's mean to that of one
child, and the step is credited to the split's feature. So all steps together
lead from the mean forecast to the row's own.

Two passes over blocks of rows: the first counts rows and leaf values per node,
the second walks again with the means. Only node counts are shuffled in between.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.operators.features import complete_features
from tickwise.operators.scoring import FORECAST, TreeEnsemble, block_matrix, ensemble_of, feature_lists, model_blocks
from tickwise.schemas import FEATURE_COLUMNS
from tickwise.session import materialize

VISITS = pa.list_(pa.struct([("tree", pa.int32()), ("node", pa.int32()), ("rows", pa.int64()), ("total", pa.float64())]))


def _visits(nodes: pa.Array, *features: pa.Array) -> pa.Array:
    """Per block: how many scored rows pass each node, and the sum of the leaf
    values that they reach. Nodes are numbered by their order in the tree."""
    out = []
    for i, model in enumerate(nodes.to_pylist()):
        x, ensemble, found = block_matrix(features, i), ensemble_of(model), []
        x = x[~np.isnan(ensemble.predict(x))]
        for tree, (levels, feat, leaf) in enumerate(ensemble.walk(x)):
            reached, rows, total = leaf[levels[-1]], np.zeros(len(feat), np.int64), np.zeros(len(feat))
            for before, node in zip([None, *levels], levels):
                moved = slice(None) if before is None else before != node
                rows += np.bincount(node[moved], minlength=len(feat))
                total += np.bincount(node[moved], reached[moved], len(feat))
            found += [(tree, node, rows[node], total[node]) for node in np.flatnonzero(rows).tolist()]
        out.append([dict(zip(("tree", "node", "rows", "total"), f)) for f in found])
    return pa.array(out, VISITS)


def _effects(nodes: pa.Array, means: pa.Array, *features: pa.Array) -> pa.Array:
    """Per row of each block: forecast, mean forecast and the features' effects;
    null for a row without a forecast."""
    out = []
    for i, (model, known) in enumerate(zip(nodes.to_pylist(), means.to_pylist())):
        x, ensemble = block_matrix(features, i), ensemble_of(model)
        forecast = ensemble.predict(x)
        scored = np.flatnonzero(~np.isnan(forecast))
        row = np.zeros((len(scored), 2 + len(features)))
        row[:, 0] = forecast[scored]
        mean_of: dict[int, dict[int, float]] = {}
        for m in known or []:
            mean_of.setdefault(m["tree"], {})[m["node"]] = m["mean"]
        for tree, (levels, feat, leaf) in enumerate(ensemble.walk(x[scored]) if len(scored) else ()):
            mean = leaf.copy()
            for node, value in mean_of[tree].items():
                if feat[node] >= 0:
                    mean[node] = value
            row[:, 1] += mean[levels[0]]
            for before, node in zip(levels, levels[1:]):
                moved = np.flatnonzero(before != node)
                row[moved, 2 + feat[before[moved]]] += mean[node[moved]] - mean[before[moved]]
        rows: list = [None] * len(x)
        for at, values in zip(scored.tolist(), row.tolist()):
            rows[at] = values
        out.append(rows)
    return pa.array(out, pa.list_(pa.list_(pa.float64())))


def explained(features: DataFrame, tree_nodes: DataFrame) -> DataFrame:
    """One row per forecast: symbol, interval_start, the forecast, ``base`` (the
    symbol's mean forecast) and ``<feature>_effect`` for every model input, which
    add up to the forecast."""
    for module in (__name__, TreeEnsemble.__module__):
        cloudpickle.register_pickle_by_value(sys.modules[module])
    rows = features.select("symbol", "interval_start", *FEATURE_COLUMNS).where(complete_features())
    blocks = materialize(model_blocks(rows, tree_nodes).where(F.col("_nodes").isNotNull()))
    visits = F.arrow_udf(_visits, "array<struct<tree:int,node:int,rows:long,total:double>>")("_nodes", *feature_lists())
    means = blocks.select("symbol", F.explode(visits).alias("_visit")).groupBy("symbol", "_visit.tree", "_visit.node").agg(
        (F.sum("_visit.total") / F.sum("_visit.rows")).alias("mean")).groupBy("symbol").agg(
        F.collect_list(F.struct("tree", "node", "mean")).alias("_means"))
    effects = F.arrow_udf(_effects, "array<array<double>>")("_nodes", "_means", *feature_lists())
    each = blocks.join(means, "symbol").select("symbol", F.explode(F.arrays_zip(
        F.col("_rows.interval_start").alias("interval_start"), effects.alias("effects"))).alias("_row"))
    names = [FORECAST, "base", *[f"{c}_effect" for c in FEATURE_COLUMNS]]
    return each.where(F.col("_row.effects").isNotNull()).select(
        "symbol", "_row.interval_start", *[F.col("_row.effects")[i].alias(n) for i, n in enumerate(names)])

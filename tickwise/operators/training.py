"""Training of boosted regression trees, one model per group, for all groups at once.

Trees grow level by level. Features are cut into bins at their quantiles, and a
level needs only the sum of the errors left and the number of rows per (group,
node, feature, bin): a small histogram that tasks add up before anything is
shuffled. So a group may hold any share of the rows. Splits are chosen from the
histograms and joined back to the rows. Neither rows, histograms nor models are
collected.

Models come out as node rows (see ``schemas.TREE_NODES``): tree 0 is a lone leaf
with the mean target, and a split goes left when the feature, as a 32-bit float,
is below the threshold.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.prefix import running_sums
from tickwise.schemas import FEATURE_COLUMNS, TREE_NODES
from tickwise.session import materialize

NODE = ["_group", "node"]


@dataclass(frozen=True)
class TreeParameters:
    """Size and caution of the trees. Leaves shrink towards 0 as if they held
    ``smoothing`` further rows without an error."""

    trees: int = 10
    depth: int = 2
    rate: float = 0.3
    smoothing: float = 20.0
    least_rows: int = 10
    bins: int = 32


def with_target(series: DataFrame, target: str, ahead: int, output: str = "target") -> DataFrame:
    """``series`` with ``target`` as it stands ``ahead`` rows later in the
    symbol (null where there is no such row). Needs ``series_pos``."""
    later = series.select("symbol", (F.col("series_pos") - ahead).alias("series_pos"), F.col(target).alias(output))
    return series.join(later, ["symbol", "series_pos"], "left")


def split_holdout(examples: DataFrame, ahead: int, share: int = 5) -> DataFrame:
    """``examples`` with ``part``: ``holdout`` for the last ``1/share`` of each
    symbol's rows (rounded down), ``train`` for those whose target lies before
    all of the holdout, and null for the rows in between. Needs ``series_pos``."""
    numbered = running_sums(examples.withColumn("_one", F.lit(1)), ["symbol"], "series_pos", {"_rank": "_one"}, block_size=8192)
    counts = examples.groupBy("symbol").agg(F.count("*").alias("_n"))
    cut = F.col("_n") - F.floor(F.col("_n") / share)
    held = materialize(numbered.join(counts, "symbol").withColumn("_held", F.col("_rank") > cut).drop("_one", "_rank", "_n"))
    first = held.where("_held").groupBy("symbol").agg(F.min("series_pos").alias("_first"))
    part = F.when(F.col("_held"), "holdout").when(
        F.col("_first").isNull() | (F.col("series_pos") + ahead < F.col("_first")), "train")
    return held.join(first, "symbol", "left").withColumn("part", part).drop("_held", "_first")


def _binned(examples: DataFrame, group: str, target: str, bins: int) -> tuple[DataFrame, DataFrame]:
    """The rows as (group, bins, error), and each group's bin edges and mean
    target. Bin b of a feature holds the values below edge b and not below the
    edge before."""
    shares = F.array(*[F.lit(i / bins) for i in range(1, bins)])
    edges = examples.groupBy(F.col(group).alias("_group")).agg(
        F.avg(target).alias("base"),
        F.array(*[F.array_sort(F.array_distinct(F.percentile_approx(F.col(c).cast("float"), shares, F.lit(10_000))))
                  for c in FEATURE_COLUMNS]).alias("edges"))
    edges = materialize(edges)

    def place(i: int, name: str):
        return F.size(F.filter(F.col("edges")[i], lambda e: e <= F.col(name).cast("float")))

    rows = examples.join(edges, F.col(group) == F.col("_group")).select(
        "_group", F.array(*[place(i, c) for i, c in enumerate(FEATURE_COLUMNS)]).alias("bins"),
        (F.col(target) - F.col("base")).alias("error"), F.lit(0).alias("node"))
    return materialize(rows), edges


def _splits(rows: DataFrame, p: TreeParameters) -> DataFrame:
    """For each (group, node) its value as a leaf and, unless no split helps,
    the best split (feature, bin) with the values of both sides as leaves."""
    histogram = rows.select(*NODE, "error", F.posexplode("bins").alias("feature", "bin")).groupBy(*NODE, "feature", "bin").agg(
        F.sum("error").alias("sum"), F.count("*").alias("n"))
    below = Window.partitionBy(*NODE, "feature").orderBy("bin")
    whole = Window.partitionBy(*NODE, "feature")
    sides = histogram.select(
        *NODE, "feature", "bin", F.sum("sum").over(below).alias("l"), F.sum("n").over(below).alias("nl"),
        F.sum("sum").over(whole).alias("all"), F.sum("n").over(whole).alias("n"))
    rest, right = F.col("all") - F.col("l"), F.col("n") - F.col("nl")

    def value(total, n):
        return total / (n + p.smoothing)

    gain = F.col("l") * value(F.col("l"), F.col("nl")) + rest * value(rest, right) - F.col("all") * value(F.col("all"), F.col("n"))
    split = F.when((F.col("nl") >= p.least_rows) & (right >= p.least_rows) & (gain > 0), F.struct(
        gain.alias("gain"), (-F.col("feature")).alias("feature"), (-F.col("bin")).alias("bin"),
        (p.rate * value(F.col("l"), F.col("nl"))).alias("left"), (p.rate * value(rest, right)).alias("right")))
    best = sides.groupBy(*NODE).agg(F.max(split).alias("s"), F.max(F.when(F.col("feature") == 0, p.rate * value(F.col("all"), F.col("n")))).alias("leaf"))
    return best.select(*NODE, "leaf", (-F.col("s.feature")).alias("feature"), (-F.col("s.bin")).alias("bin"), "s.left", "s.right")


def _grown(rows: DataFrame, splits: DataFrame, last: bool) -> DataFrame:
    """Send rows to the children of their node, or after the ``last`` level
    take the value of their leaf off their error and start at the root again."""
    left = F.col("bins")[F.col("feature")] <= F.col("bin")
    side = F.when(F.col("feature").isNull(), F.col("leaf")).when(left, F.col("left")).otherwise(F.col("right"))
    child = F.when(F.col("feature").isNull(), F.col("node")).when(left, 2 * F.col("node") + 1).otherwise(2 * F.col("node") + 2)
    moved = (F.col("error") - side, F.lit(0)) if last else (F.col("error"), child)
    return rows.join(splits, NODE).select("_group", "bins", moved[0].alias("error"), moved[1].cast("int").alias("node"))


def train_trees(examples: DataFrame, group: str = "symbol", target: str = "target",
                parameters: TreeParameters = TreeParameters()) -> DataFrame:
    """Node rows of one boosted model per ``group``.

    Needs the model features and ``target``; rows with a null or NaN among them
    have to be left out before. Rows without a group train nothing. An empty
    table gives no nodes.
    """
    p = parameters
    rows, edges = _binned(examples.where(F.col(group).isNotNull()), group, target, p.bins)
    name = F.array(*[F.lit(c) for c in FEATURE_COLUMNS])

    def node(found, tree, at, feature=F.lit(None), threshold=F.lit(None), left=F.lit(None), right=F.lit(None), leaf=F.lit(None)):
        values = [F.col("_group"), F.lit(tree), at, feature, threshold, left, right, leaf]
        return found.select(*[v.cast(f.dataType).alias(f.name) for v, f in zip(values, TREE_NODES.fields)])

    nodes = [node(edges, 0, F.lit(0), leaf=F.col("base"))]
    for tree in range(1, p.trees + 1):
        for level in range(p.depth):
            last = level == p.depth - 1
            splits = materialize(_splits(rows, p))
            used = splits.where("feature is not null").join(edges, "_group")
            here, children = F.col("node"), [2 * F.col("node") + 1, 2 * F.col("node") + 2]
            nodes.append(node(used, tree, here, name[F.col("feature")], F.col("edges")[F.col("feature")][F.col("bin")], *children))
            if last:
                nodes += [node(used, tree, children[0], leaf=F.col("left")), node(used, tree, children[1], leaf=F.col("right")),
                          node(splits.where("feature is null"), tree, here, leaf=F.col("leaf"))]
            if not last or tree < p.trees:
                rows = materialize(_grown(rows, splits, last))
    return reduce(DataFrame.unionByName, nodes)

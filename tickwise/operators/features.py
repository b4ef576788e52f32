"""Rolling volatility features over each symbol's candle series.

Windows count rows, not minutes (missing minutes are not filled) and include
the current row. A series is one row per (symbol, interval_start), ordered by
interval_start.

Scale: a window partitioned by symbol alone would put a whole symbol -- which
can be a third of all rows -- into one task. Instead each series is numbered
with bounded (symbol, UTC day) windows plus a prefix sum over a small per-day
count table, cut into fixed-size blocks of rows, and every block receives a
copy of the ``halo`` rows before it. Windows then run per (symbol, block); the
copies are dropped afterwards, so results equal an unblocked computation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.times import epoch_day
from tickwise.operators.candles import winner_order
from tickwise.schemas import FEATURE_COLUMNS


@dataclass(frozen=True)
class FeatureSpec:
    """Window lengths of the model inputs (defaults are the live job's)."""

    vol_windows: tuple = (5, 22, 60)
    vol_lags: tuple = (1, 5)
    roc_lags: tuple = (5, 22)
    volume_window: int = 5
    lagged_vol_window: int = 60

    @property
    def halo(self) -> int:
        """Earlier rows one feature row can depend on: the lagged volatility
        reaches back ``lag + window`` closes (65 by default)."""
        return max(
            max(self.vol_windows),
            self.lagged_vol_window + max(self.vol_lags),
            max(self.roc_lags),
            self.volume_window - 1,
        )


DEFAULT_SPEC = FeatureSpec()
DEFAULT_BLOCK_ROWS = 8192


def _positive_finite(x: Column) -> Column:
    return (x > F.lit(0.0)) & (x < F.lit(float("inf"))) & ~F.isnan(x)


def _number_series(candidates: DataFrame, short: bool = False) -> DataFrame:
    """Reduce candidate versions to one winner per key and number each
    symbol's rows 1..n by interval_start (column ``_pos``).

    The winner pick and the numbering share one shuffle on (symbol, day); a
    day holds at most 1440 one-minute keys, so no window group is unbounded.
    ``short`` series are numbered whole instead, which saves a join.
    """
    # The explicit filter keeps both uses of ``winners`` identical, so the
    # count branch reuses the shuffle instead of scanning again.
    day = candidates.withColumn("_day", epoch_day(F.col("interval_start"))).where(F.col("_day").isNotNull())
    by_day = Window.partitionBy("symbol") if short else Window.partitionBy("symbol", "_day")
    # Features read only close and volume, so ties beyond them cannot matter.
    pick = by_day.orderBy(F.col("interval_start"), *winner_order(total=False))
    winners = (
        day.withColumn("_prev_key", F.lag("interval_start").over(pick))
        .where(F.col("_prev_key").isNull() | (F.col("_prev_key") != F.col("interval_start")))
        .drop("_prev_key")
    )
    if short:
        return winners.withColumn("_pos", F.row_number().over(by_day.orderBy("interval_start"))).drop("_day")
    return _number_days(winners)


def number_rows(series: DataFrame) -> DataFrame:
    """Number each symbol's rows 1..n by interval_start (column ``_pos``).
    ``series`` has one row per key."""
    return _number_days(series.withColumn("_day", epoch_day(F.col("interval_start"))))


def _number_days(series: DataFrame) -> DataFrame:
    """``number_rows`` for a series that already has its UTC day (``_day``)."""
    winners = series.withColumn("_rn", F.row_number().over(Window.partitionBy("symbol", "_day").orderBy("interval_start")))
    per_day = winners.groupBy("symbol", "_day").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("symbol").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.select(
        "symbol", "_day", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base")
    )
    return (
        winners.join(offsets, ["symbol", "_day"])
        .withColumn("_pos", F.col("_base") + F.col("_rn"))
        .drop("_base", "_rn", "_day")
    )


def _blocked(numbered: DataFrame, block_rows: int, halo: int) -> DataFrame:
    """Assign each row to its block and copy the last ``halo`` rows of every
    block into the next one, flagged ``_halo``."""
    if halo >= block_rows:
        raise ValueError("block_rows must exceed the feature halo")
    idx = F.col("_pos") - 1
    home = F.floor(idx / F.lit(block_rows)).cast("long")
    in_tail = F.pmod(idx, F.lit(block_rows)) >= F.lit(block_rows - halo)
    targets = F.when(in_tail, F.array(home, home + 1)).otherwise(F.array(home))
    return (
        numbered.withColumn("_home", home)
        .withColumn("_blk", F.explode(targets))
        .withColumn("_halo", F.col("_blk") != F.col("_home"))
        .drop("_home")
    )


def _with_features(blocked: DataFrame, spec: FeatureSpec) -> DataFrame:
    w = Window.partitionBy("symbol", "_blk").orderBy("_pos")

    def rows(n):
        return w.rowsBetween(1 - n, 0)

    close, prev = F.col("close"), F.col("prev_close")
    ratio = F.try_divide(close, prev)
    layer1 = blocked.withColumns({
        "prev_close": F.lag("close", 1).over(w),
        "prev_interval_start": F.lag("interval_start", 1).over(w),
        **{f"_close_{k}": F.lag("close", k).over(w) for k in spec.roc_lags},
        "volume_rolling_mean": F.avg("volume").over(rows(spec.volume_window)),
    }).withColumn(
        "log_return", F.when(_positive_finite(ratio), F.log(ratio))
    )
    layer2 = layer1.withColumns({
        f"realized_vol_{n}": F.stddev_samp("log_return").over(rows(n))
        for n in sorted(set(spec.vol_windows) | {spec.lagged_vol_window})
    })
    lagged = f"realized_vol_{spec.lagged_vol_window}"
    layer3 = layer2.withColumns({
        **{f"lag_{k}_vol": F.lag(lagged, k).over(w) for k in spec.vol_lags},
        **{
            f"roc_{k}": F.when(
                F.col(f"_close_{k}").isNotNull() & (F.col(f"_close_{k}") != 0) & close.isNotNull(),
                (close - F.col(f"_close_{k}")) / F.col(f"_close_{k}"),
            )
            for k in spec.roc_lags
        },
    })
    return layer3.drop(*[f"_close_{k}" for k in spec.roc_lags])


def feature_table(candidates: DataFrame, spec: FeatureSpec = DEFAULT_SPEC,
                  block_rows: int = DEFAULT_BLOCK_ROWS, keep_position: bool = False, short: bool = False) -> DataFrame:
    """Candidate versions (see ``candles.versions``) -> one row per series key
    with the candle columns, ``prev_close``, ``log_return`` and the features.

    Winner per key follows ``candles.winner_order``. Blocking is exact: every
    kept row sees at least ``spec.halo`` earlier rows of its symbol. With
    ``keep_position`` the 1-based row number within the symbol is kept as
    ``series_pos``, so rows a fixed distance apart can be paired by an
    equi-join instead of a window over the whole symbol. ``short`` says that
    every symbol has few candidates: the result is the same with fewer steps.
    """
    numbered = _number_series(candidates, short)
    blocked = _blocked(numbered, block_rows, spec.halo)
    out = _with_features(blocked, spec).where(~F.col("_halo"))
    if keep_position:
        out = out.withColumn("series_pos", F.col("_pos"))
    helpers = [c for c in out.columns if c.startswith("_")]
    return out.drop(*helpers)


def features_at(numbered: DataFrame, keys: DataFrame, spec: FeatureSpec = DEFAULT_SPEC, block_rows: int = 1024) -> DataFrame:
    """The features of some rows of a series (``number_rows``), the same as
    over the whole series. Only the blocks of rows that hold a key, and the
    ones before them, are windowed."""
    block = F.floor((F.col("_pos") - 1) / F.lit(block_rows)).cast("long")
    placed = numbered.withColumn("_near", block)
    holding = placed.join(keys, ["symbol", "interval_start"], "left_semi")
    needed = holding.select("symbol", F.explode(F.array(F.col("_near"), F.col("_near") - 1)).alias("_near")).distinct()
    near = placed.join(needed, ["symbol", "_near"], "left_semi").drop("_near")
    out = _with_features(_blocked(near, block_rows, spec.halo), spec).where(~F.col("_halo"))
    return out.drop(*[c for c in out.columns if c.startswith("_")]).join(keys, ["symbol", "interval_start"], "left_semi")


def series_tail(candidates: DataFrame, spec: FeatureSpec = DEFAULT_SPEC,
                keys_unique: bool = False) -> tuple[DataFrame, DataFrame]:
    """The candidates of each symbol's newest UTC days that hold its last
    ``spec.halo + 1`` keys, and each symbol's key count (``series_rows``).

    The newest row of a symbol depends on at most ``spec.halo`` earlier rows,
    so ``feature_table`` over the tail gives it the same features as over the
    whole series, while the windowed work stays bounded per symbol however
    long its history. Days are chosen from a small (symbol, day) count table;
    the tail keeps whole days, so it never splits a key's versions.

    With ``keys_unique`` (the caller guarantees one candidate per key, as
    for candles aggregated from trades) keys are counted as rows, which
    combines on the map side instead of shuffling every key for a distinct
    count.
    """
    day = candidates.withColumn("_day", epoch_day(F.col("interval_start"))).where(F.col("_day").isNotNull())
    keys = F.count(F.lit(1)) if keys_unique else F.count_distinct("interval_start")
    per_day = day.groupBy("symbol", "_day").agg(keys.alias("_n"))
    newer = Window.partitionBy("symbol").orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    needed = (
        per_day.withColumn("_newer", F.coalesce(F.sum("_n").over(newer), F.lit(0)))
        .where(F.col("_newer") <= F.lit(spec.halo))
        .select("symbol", "_day")
    )
    tail = day.join(needed, ["symbol", "_day"], "left_semi").drop("_day")
    totals = per_day.groupBy("symbol").agg(F.coalesce(F.sum("_n"), F.lit(0).cast("long")).alias("series_rows"))
    return tail, totals


def complete_features(columns=FEATURE_COLUMNS) -> Column:
    """A row can be scored when none of its features is null or NaN."""
    cond = F.lit(True)
    for name in columns:
        cond = cond & F.col(name).isNotNull() & ~F.isnan(F.col(name))
    return cond

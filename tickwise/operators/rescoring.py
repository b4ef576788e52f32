"""What new topic records change in the forecasts of a candle series.

A forecast depends on its row and the ``halo`` rows before it. So a new or revised
candle touches its own row and as many after it; all other forecasts stay.
Positions in the series tell which rows those are, and features are computed
only around them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.risk import risk_band
from tickwise.operators import candles as C
from tickwise.operators.features import DEFAULT_SPEC, features_at, number_rows
from tickwise.operators.prefix import running_max_before
from tickwise.operators.scoring import FORECAST
from tickwise.session import materialize

KEY = ["symbol", "interval_start"]


def series_before_and_after(archive: DataFrame, records: DataFrame) -> DataFrame:
    """One row per key of the merged series with close and volume as they are
    now (``now``) and as the archive alone has them (``was``, null if it has no
    such row), from one pass over all versions."""
    order = F.struct("_emit", "_src", "_part", "_off", "close", "volume")
    values = F.struct("close", "volume")
    return C.versions(archive, records).groupBy(*KEY).agg(
        F.max_by(values, order).alias("now"), F.max_by(values, F.when(F.col("_src") == 0, order)).alias("was"))


def changed_rows(series: DataFrame, halo: int = DEFAULT_SPEC.halo) -> DataFrame:
    """Keys whose forecast may differ, with ``change``: ``new``, ``revised``
    (another close or volume) or ``affected`` (one of the ``halo`` rows before is
    new or revised). ``series`` is numbered."""
    same = F.col("now.close").eqNullSafe(F.col("was.close")) & F.col("now.volume").eqNullSafe(F.col("was.volume"))
    marked = series.withColumn("change", F.when(F.col("was").isNull(), "new").when(~same, "revised"))
    marked = marked.withColumn("_changed", F.when(F.col("change").isNotNull(), F.col("_pos")))
    last = running_max_before(marked, ["symbol"], "_pos", "_changed", "_last", block_size=8192)
    change = F.coalesce("change", F.when(F.col("_pos") - F.col("_last") <= halo, "affected"))
    return last.select(*KEY, change.alias("change")).where(F.col("change").isNotNull())


def rescored(archive: DataFrame, records: DataFrame, scorer: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Old and new forecast of every new, revised or affected row. ``records``
    are decoded topic records; ``scorer`` adds the forecast to a feature table."""
    series = materialize(series_before_and_after(archive, records))
    now = materialize(number_rows(series))
    changes = materialize(changed_rows(now))

    def forecasts(numbered: DataFrame, version: str, keys: DataFrame, name: str) -> DataFrame:
        rows = numbered.select(*KEY, "_pos", f"{version}.close", f"{version}.volume")
        return scorer(features_at(rows, keys.select(*KEY))).select(*KEY, F.col(FORECAST).alias(name))

    new = forecasts(now, "now", changes, "new_forecast")
    before = number_rows(series.where(F.col("was").isNotNull()))
    old = forecasts(before, "was", changes.where(F.col("change") != "new"), "old_forecast")
    return changes.join(new, KEY).join(old, KEY, "left").select(
        *KEY, "change", "old_forecast", "new_forecast", risk_band(F.col("new_forecast")).alias("risk_signal"))

"""The reporting job: reload the stored predictions and metrics and
recompute every dashboard panel, on a fixed refresh interval."""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import reports as R
from tickwise.plans.results import predictions, run_metrics

REFRESH_SECONDS = 5.0


class Dashboard:
    """Every panel as a lazy DataFrame over freshly read tables."""

    def __init__(self, spark: SparkSession, tables_dir: str, watchlist=R.DEFAULT_WATCHLIST, recent: int = 20):
        self.spark = spark
        self.tables_dir = tables_dir
        self.watchlist = watchlist
        self.recent = recent

    def panels(self) -> dict[str, DataFrame]:
        preds = predictions(self.spark, self.tables_dir)
        metrics = run_metrics(self.spark, self.tables_dir)
        return {
            "watchlist": R.watchlist_forecasts(self.spark, preds, self.watchlist),
            "headline": R.headline_kpis(preds),
            "risk_board": R.risk_board(preds),
            "forecast_pivot": R.forecast_pivot(preds),
            "current_vs_forecast": R.current_vs_forecast(preds),
            "latency_series": R.latency_series(preds),
            "system_metrics": R.system_metrics_series(metrics),
            "recent_predictions": R.recent_predictions(preds, self.recent),
            "recent_metrics": R.recent_metrics(metrics, self.recent),
        }

    def refresh(self, render: Callable[[str, DataFrame], None] | None = None) -> dict[str, DataFrame]:
        """Recompute all panels; ``render`` receives each one (for example to
        collect the small panels or write them out)."""
        panels = self.panels()
        for name, frame in panels.items():
            if render is not None:
                render(name, frame)
        return panels

    def run(self, render: Callable[[str, DataFrame], None], every_seconds: float = REFRESH_SECONDS,
            times: int | None = None) -> None:
        """Refresh every ``every_seconds`` (forever, or ``times`` times)."""
        done = 0
        while times is None or done < times:
            started = time.monotonic()
            self.refresh(render)
            done += 1
            time.sleep(max(0.0, every_seconds - (time.monotonic() - started)))


def dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One refresh of the dashboard: every row of every panel, as JSON."""
    rows = [frame.select(F.lit(name).alias("panel"), F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("row"))
            for name, frame in Dashboard(spark, tables_dir).refresh().items()]
    return reduce(DataFrame.unionByName, rows)

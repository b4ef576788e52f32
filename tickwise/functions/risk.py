"""Risk banding of volatility forecasts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default band edges of the scoring job: above 0.02 is HIGH, above 0.01 MEDIUM.
HIGH_THRESHOLD = 0.02
MEDIUM_THRESHOLD = 0.01


def usable(value: Column) -> Column:
    """True when a double is neither null nor NaN."""
    return value.isNotNull() & ~F.isnan(value)


def risk_band(forecast: Column, high: float = HIGH_THRESHOLD, medium: float = MEDIUM_THRESHOLD) -> Column:
    """'HIGH' above ``high``, 'MEDIUM' above ``medium``, else 'LOW'; both
    bounds strict. Null and NaN forecasts give null (Spark orders NaN above
    every number, so it is excluded before comparing)."""
    return (
        F.when(~usable(forecast), F.lit(None).cast("string"))
        .when(forecast > F.lit(high), F.lit("HIGH"))
        .when(forecast > F.lit(medium), F.lit("MEDIUM"))
        .otherwise(F.lit("LOW"))
    )

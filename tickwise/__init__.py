"""tickwise: market time-series analytics on Spark.

Turns raw exchange feeds into one-minute OHLCV candles, reconciles revised
and redelivered data, derives rolling volatility features, scores them with
per-symbol boosted-tree models, bands forecasts into risk levels and answers
reporting and run-health questions -- as DataFrame and Structured Streaming
jobs that scale with the data.
"""

__version__ = "0.1.0"

"""DataFrame -> DataFrame operators: candles, features, scoring, feed decoding,
metrics, reports and data-quality checks."""

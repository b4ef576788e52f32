SELECT TRY_CAST(prediction_timestamp AS TIMESTAMP) AS prediction_time, symbol, interval_start, latency_seconds
FROM predictions WHERE TRY_CAST(prediction_timestamp AS TIMESTAMP) IS NOT NULL AND latency_seconds IS NOT NULL

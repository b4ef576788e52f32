SELECT avg(latency_seconds) FILTER (WHERE latency_seconds IS NOT NULL AND NOT isnan(latency_seconds)) AS avg_latency_seconds,
       count(*) FILTER (WHERE predicted_volatility_60min IS NOT NULL AND NOT isnan(predicted_volatility_60min)) AS forecast_count,
       count(*) AS "rows"
FROM predictions

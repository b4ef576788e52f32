WITH v AS (
  SELECT symbol, CAST(to_timestamp(interval_start) AT TIME ZONE 'UTC' AS DATE) AS day, latency_seconds
  FROM (SELECT DISTINCT * FROM predictions)
  WHERE latency_seconds IS NOT NULL AND isfinite(latency_seconds)
)
SELECT symbol, day, count(*) AS n, quantile_cont(latency_seconds, 0.5) AS p50,
       quantile_cont(latency_seconds, 0.95) AS p95, quantile_cont(latency_seconds, 0.99) AS p99
FROM v GROUP BY symbol, day

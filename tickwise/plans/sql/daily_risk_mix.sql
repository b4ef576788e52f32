WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY batch_id, symbol, interval_start
         ORDER BY TRY_CAST(prediction_timestamp AS TIMESTAMP) DESC NULLS LAST, run_id DESC NULLS LAST,
                  market_timestamp DESC NULLS LAST) AS rk
  FROM predictions
), d AS (SELECT * EXCLUDE (rk) FROM ranked WHERE rk = 1)
SELECT symbol, CAST(to_timestamp(interval_start) AT TIME ZONE 'UTC' AS DATE) AS day,
  count(*) FILTER (WHERE risk_signal = 'HIGH') AS high, count(*) FILTER (WHERE risk_signal = 'MEDIUM') AS medium,
  count(*) FILTER (WHERE risk_signal = 'LOW') AS low, count(*) FILTER (WHERE risk_signal IS NULL) AS unscored
FROM d GROUP BY ALL

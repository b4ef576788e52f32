WITH ranked AS (
  SELECT *, TRY_CAST(prediction_timestamp AS TIMESTAMP) AS prediction_time,
         row_number() OVER (PARTITION BY symbol ORDER BY TRY_CAST(prediction_timestamp AS TIMESTAMP) DESC NULLS LAST,
                            interval_start DESC, market_timestamp DESC NULLS LAST, run_id DESC) AS rk
  FROM predictions
), l AS (SELECT * FROM ranked WHERE rk = 1)
SELECT symbol, prediction_time, interval_start, close, predicted_volatility_60min, current_volatility, latency_seconds, risk_signal FROM l

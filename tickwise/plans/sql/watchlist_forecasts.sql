WITH ranked AS (
  SELECT *, TRY_CAST(prediction_timestamp AS TIMESTAMP) AS prediction_time,
         row_number() OVER (PARTITION BY symbol ORDER BY TRY_CAST(prediction_timestamp AS TIMESTAMP) DESC NULLS LAST,
                            interval_start DESC, market_timestamp DESC NULLS LAST, run_id DESC) AS rk
  FROM predictions
), l AS (SELECT * FROM ranked WHERE rk = 1)
SELECT w.symbol, CASE WHEN l.predicted_volatility_60min IS NULL OR isnan(l.predicted_volatility_60min) THEN 'N/A'
  ELSE printf('%.5f', l.predicted_volatility_60min) END AS forecast_text
FROM (VALUES ('BTC-USD'), ('ETH-USD')) w(symbol) LEFT JOIN l ON l.symbol = w.symbol

WITH pr AS (
  SELECT symbol, interval_start, predicted_volatility_60min AS forecast,
         row_number() OVER (PARTITION BY symbol, interval_start ORDER BY TRY_CAST(prediction_timestamp AS TIMESTAMP) DESC NULLS LAST,
                            batch_id DESC NULLS LAST, run_id DESC NULLS LAST, predicted_volatility_60min DESC) AS rk
  FROM predictions
  WHERE predicted_volatility_60min IS NOT NULL AND NOT isnan(predicted_volatility_60min)
    AND symbol IS NOT NULL AND interval_start IS NOT NULL
), b AS (
  SELECT *, CASE WHEN forecast > 0.02 THEN 'HIGH' WHEN forecast > 0.01 THEN 'MEDIUM' ELSE 'LOW' END AS band FROM pr WHERE rk = 1
), l AS (
  SELECT *, lag(band) OVER (PARTITION BY symbol ORDER BY interval_start) AS before FROM b
), e AS (
  SELECT *, sum(CASE WHEN before = band THEN 0 ELSE 1 END) OVER (PARTITION BY symbol ORDER BY interval_start) AS episode FROM l
)
SELECT symbol, min(band) AS risk_signal, min(interval_start) AS first_interval, max(interval_start) AS last_interval,
       count(*) AS forecasts, max(forecast) AS peak_forecast, arg_min_null(before, interval_start) AS previous_band
FROM e GROUP BY symbol, episode

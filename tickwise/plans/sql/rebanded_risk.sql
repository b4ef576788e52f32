WITH b AS (
  SELECT *, CASE WHEN predicted_volatility_60min IS NULL OR isnan(predicted_volatility_60min) THEN NULL
                 WHEN predicted_volatility_60min > 0.02 THEN 'HIGH'
                 WHEN predicted_volatility_60min > 0.01 THEN 'MEDIUM' ELSE 'LOW' END AS band
  FROM predictions
)
SELECT run_id, batch_id, symbol, interval_start, predicted_volatility_60min, band AS risk_signal,
       risk_signal AS stored_risk, band IS DISTINCT FROM risk_signal AS changed
FROM b

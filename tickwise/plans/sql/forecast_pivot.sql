SELECT prediction_time, symbol, arg_max(predicted_volatility_60min, (interval_start, run_id, batch_id)) AS forecast
FROM (SELECT *, TRY_CAST(prediction_timestamp AS TIMESTAMP) AS prediction_time FROM predictions)
WHERE prediction_time IS NOT NULL AND predicted_volatility_60min IS NOT NULL AND NOT isnan(predicted_volatility_60min)
GROUP BY prediction_time, symbol

SELECT TRY_CAST(prediction_timestamp AS TIMESTAMP) AS prediction_time, symbol, interval_start,
       current_volatility, predicted_volatility_60min
FROM predictions WHERE TRY_CAST(prediction_timestamp AS TIMESTAMP) IS NOT NULL

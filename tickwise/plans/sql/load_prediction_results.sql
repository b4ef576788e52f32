SELECT run_id, batch_id, TRY_CAST(prediction_timestamp AS TIMESTAMP) AS prediction_time,
       TRY_CAST(market_timestamp AS TIMESTAMP) AS market_time, symbol, interval_start, close, volume,
       predicted_volatility_60min, current_volatility, rolling_volatility_5, rolling_volatility_22,
       log_return, roc, latency_seconds, risk_signal
FROM predictions

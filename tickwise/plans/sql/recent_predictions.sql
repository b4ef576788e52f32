SELECT CAST(row_number() OVER (ORDER BY prediction_time DESC NULLS LAST, interval_start DESC, symbol ASC, run_id DESC,
         batch_id DESC, market_timestamp DESC, latency_seconds DESC) AS INTEGER) AS rank,
       prediction_time, symbol, interval_start, predicted_volatility_60min, risk_signal, latency_seconds
FROM (SELECT *, TRY_CAST(prediction_timestamp AS TIMESTAMP) AS prediction_time FROM predictions)
ORDER BY rank LIMIT 20

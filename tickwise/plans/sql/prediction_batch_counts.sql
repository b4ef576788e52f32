SELECT run_id, batch_id, count(*) AS "rows", count(predicted_volatility_60min) AS forecasts
FROM predictions GROUP BY run_id, batch_id

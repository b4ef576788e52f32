WITH s AS (
  SELECT run_id, batch_id, count(*) AS stored_rows, count(predicted_volatility_60min) AS stored_forecasts
  FROM (SELECT DISTINCT * FROM predictions) GROUP BY run_id, batch_id
), k AS (
  SELECT run_id, batch_id FROM batch_log UNION SELECT run_id, batch_id FROM s
)
SELECT k.run_id, k.batch_id, b.message_count AS logged_rows, b.prediction_count AS logged_forecasts,
       coalesce(s.stored_rows, 0) AS stored_rows, coalesce(s.stored_forecasts, 0) AS stored_forecasts,
       CASE WHEN b.run_id IS NULL THEN 'not_logged'
            WHEN coalesce(s.stored_rows, 0) = 0 THEN 'missing_in_sink'
            WHEN b.message_count = coalesce(s.stored_rows, 0) AND b.prediction_count = coalesce(s.stored_forecasts, 0) THEN 'match'
            ELSE 'mismatch' END AS status
FROM k LEFT JOIN batch_log b ON b.run_id = k.run_id AND b.batch_id = k.batch_id
       LEFT JOIN s ON s.run_id = k.run_id AND s.batch_id = k.batch_id

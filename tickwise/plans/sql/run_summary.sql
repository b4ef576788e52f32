WITH v AS (
  SELECT run_id, latency_seconds FROM (SELECT DISTINCT * FROM predictions) WHERE latency_seconds IS NOT NULL
), r AS (
  SELECT run_id, max(runtime_seconds) AS runtime_seconds, count(*) AS batch_count,
         CAST(sum(message_count) AS BIGINT) AS total_messages, CAST(sum(prediction_count) AS BIGINT) AS total_predictions,
         avg(processing_time_ms) AS avg_processing_time_ms, quantile_cont(processing_time_ms, 0.95) AS p95_processing_time_ms
  FROM batch_log GROUP BY run_id
), l AS (
  SELECT run_id, avg(latency_seconds) AS a, quantile_cont(latency_seconds, 0.95) AS p FROM v GROUP BY run_id
)
SELECT r.run_id, r.runtime_seconds, r.batch_count, r.total_messages, r.total_predictions,
       CASE WHEN r.runtime_seconds > 0 THEN r.total_messages / r.runtime_seconds ELSE 0.0 END AS throughput_msg_per_sec,
       r.avg_processing_time_ms, r.p95_processing_time_ms,
       coalesce(l.a, 0.0) AS avg_latency_seconds, coalesce(l.p, 0.0) AS p95_latency_seconds
FROM r LEFT JOIN l USING (run_id)

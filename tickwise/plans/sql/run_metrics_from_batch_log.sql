WITH v AS (
  SELECT run_id, batch_id, latency_seconds FROM (SELECT DISTINCT * FROM predictions) WHERE latency_seconds IS NOT NULL
), t AS (
  SELECT b.run_id, b.batch_id, count(*) AS batch_count, sum(p.message_count) AS total_messages,
         sum(p.prediction_count) AS total_predictions, avg(p.processing_time_ms) AS avg_processing_time_ms,
         quantile_cont(p.processing_time_ms, 0.95) AS p95_processing_time_ms
  FROM batch_log b JOIN batch_log p ON p.run_id = b.run_id AND p.batch_id <= b.batch_id
  GROUP BY b.run_id, b.batch_id
), l AS (
  SELECT b.run_id, b.batch_id, coalesce(avg(v.latency_seconds), 0.0) AS avg_latency_seconds,
         coalesce(quantile_cont(v.latency_seconds, 0.95), 0.0) AS p95_latency_seconds
  FROM batch_log b LEFT JOIN v ON v.run_id = b.run_id AND v.batch_id <= b.batch_id
  GROUP BY b.run_id, b.batch_id
)
SELECT b.run_id, b.batch_id, b."timestamp", b.runtime_seconds, t.batch_count,
       CAST(t.total_messages AS BIGINT) AS total_messages, CAST(t.total_predictions AS BIGINT) AS total_predictions,
       CASE WHEN b.runtime_seconds > 0 THEN t.total_messages / b.runtime_seconds ELSE 0.0 END AS throughput_msg_per_sec,
       t.avg_processing_time_ms, t.p95_processing_time_ms, l.avg_latency_seconds, l.p95_latency_seconds
FROM batch_log b JOIN t USING (run_id, batch_id) JOIN l USING (run_id, batch_id)

WITH v AS (
  SELECT run_id, batch_id, latency_seconds FROM (SELECT DISTINCT * FROM predictions) WHERE latency_seconds IS NOT NULL
), m AS (SELECT DISTINCT run_id, batch_id FROM predictions)
SELECT m.run_id, m.batch_id, count(v.latency_seconds) AS latency_values,
       coalesce(avg(v.latency_seconds), 0.0) AS avg_latency_seconds,
       coalesce(quantile_cont(v.latency_seconds, 0.95), 0.0) AS p95_latency_seconds
FROM m LEFT JOIN v ON v.run_id = m.run_id AND v.batch_id <= m.batch_id
GROUP BY m.run_id, m.batch_id

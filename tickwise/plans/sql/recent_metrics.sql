SELECT CAST(row_number() OVER (ORDER BY time DESC NULLS LAST, batch_id DESC, runtime_seconds DESC, total_messages DESC) AS INTEGER) AS rank,
       time, batch_id, runtime_seconds, total_messages, total_predictions, throughput_msg_per_sec,
       avg_processing_time_ms, p95_latency_seconds
FROM (SELECT *, CAST(TRY_CAST("timestamp" AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS time FROM run_metrics)
ORDER BY rank LIMIT 20

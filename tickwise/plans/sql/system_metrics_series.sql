SELECT CAST(TRY_CAST("timestamp" AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS time, batch_id,
       throughput_msg_per_sec, avg_processing_time_ms, p95_latency_seconds
FROM run_metrics WHERE TRY_CAST("timestamp" AS TIMESTAMPTZ) IS NOT NULL

WITH t AS (
  SELECT "partition", "offset", TRY(decode(value)) AS txt FROM candle_topic
), j AS (
  SELECT "partition", "offset", CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS js FROM t
), f AS (
  SELECT "partition", "offset",
    json_extract_string(js, '$.timestamp') AS "timestamp",
    CASE WHEN json_type(js, '$.symbol') = 'VARCHAR' THEN json_extract_string(js, '$.symbol') END AS symbol,
    CASE WHEN json_type(js, '$.interval_start') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(js, '$.interval_start') AS BIGINT)
         WHEN json_type(js, '$.interval_start') = 'VARCHAR' AND regexp_matches(json_extract_string(js, '$.interval_start'), '^[+-]?[0-9]+$')
           THEN TRY_CAST(json_extract_string(js, '$.interval_start') AS BIGINT) END AS interval_start,
    CASE WHEN json_type(js, '$.open') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR') THEN TRY_CAST(json_extract_string(js, '$.open') AS DOUBLE) END AS open,
    CASE WHEN json_type(js, '$.high') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR') THEN TRY_CAST(json_extract_string(js, '$.high') AS DOUBLE) END AS high,
    CASE WHEN json_type(js, '$.low') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR') THEN TRY_CAST(json_extract_string(js, '$.low') AS DOUBLE) END AS low,
    CASE WHEN json_type(js, '$.close') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR') THEN TRY_CAST(json_extract_string(js, '$.close') AS DOUBLE) END AS close,
    CASE WHEN json_type(js, '$.volume') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR') THEN TRY_CAST(json_extract_string(js, '$.volume') AS DOUBLE) END AS volume,
    json_extract_string(js, '$.source') AS source,
    json_extract_string(js, '$.granularity') AS granularity
  FROM j WHERE js IS NOT NULL
), d AS (
  SELECT *, CASE WHEN regexp_matches("timestamp", '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$')
                 THEN TRY_CAST("timestamp" AS TIMESTAMPTZ) END AS emit_time
  FROM f WHERE symbol IS NOT NULL AND interval_start IS NOT NULL
)
, w AS (
  SELECT "partition", "offset", symbol, interval_start,
         max(interval_start) OVER (PARTITION BY "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
  FROM d
)
SELECT "partition", "offset", symbol, interval_start, CAST((newest - interval_start) // 60 AS BIGINT) AS minutes_behind,
       (newest - interval_start) // 60 > 30 AS beyond_bound
FROM w WHERE interval_start < newest

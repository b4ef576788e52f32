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
), u AS (
  SELECT "timestamp", symbol, interval_start, open, high, low, close, volume, source, granularity,
         1 AS src, "partition" AS p, "offset" AS o FROM f WHERE symbol IS NOT NULL AND interval_start IS NOT NULL
  UNION ALL
  SELECT *, 0, NULL, NULL FROM candles WHERE symbol IS NOT NULL AND interval_start IS NOT NULL
), e AS (
  SELECT *, CASE WHEN regexp_matches("timestamp", '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$')
                 THEN TRY_CAST("timestamp" AS TIMESTAMPTZ) END AS em FROM u
), r AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, interval_start ORDER BY em DESC NULLS LAST, src DESC,
         p DESC NULLS LAST, o DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST,
         open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, source DESC NULLS LAST,
         granularity DESC NULLS LAST, "timestamp" DESC NULLS LAST) AS rk FROM e
), v AS (
  SELECT symbol, interval_start, count(*) AS versions, max(volume) AS max_volume
  FROM (SELECT DISTINCT symbol, interval_start, "timestamp", open, high, low, close, volume FROM u)
  GROUP BY symbol, interval_start HAVING count(*) >= 2
)
SELECT v.symbol, v.interval_start, v.versions, r."timestamp" AS latest_timestamp, r.volume AS latest_volume,
       v.max_volume, r.volume < v.max_volume AS shrank
FROM v JOIN r ON r.symbol = v.symbol AND r.interval_start = v.interval_start AND r.rk = 1

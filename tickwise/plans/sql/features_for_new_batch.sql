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
, ar AS (
  SELECT *, CASE WHEN regexp_matches("timestamp", '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$') THEN TRY_CAST("timestamp" AS TIMESTAMPTZ) END AS e,
         0 AS src, CAST(NULL AS INTEGER) AS p, CAST(NULL AS BIGINT) AS o
  FROM candles WHERE symbol IS NOT NULL AND interval_start IS NOT NULL
), arw AS (
  SELECT * EXCLUDE (rk) FROM (SELECT *, row_number() OVER (PARTITION BY symbol, interval_start ORDER BY e DESC NULLS LAST, src DESC, p DESC NULLS LAST, o DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, source DESC NULLS LAST, granularity DESC NULLS LAST, "timestamp" DESC NULLS LAST) AS rk FROM ar) WHERE rk = 1
), hist AS (
  SELECT * EXCLUDE (n) FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY interval_start DESC) AS n FROM arw) WHERE n <= 180
), u AS (
  SELECT * FROM hist
  UNION ALL
  SELECT "timestamp", symbol, interval_start, open, high, low, close, volume, source, granularity, emit_time, 1, "partition", "offset" FROM d
), mw AS (
  SELECT * EXCLUDE (rk) FROM (SELECT *, row_number() OVER (PARTITION BY symbol, interval_start ORDER BY e DESC NULLS LAST, src DESC, p DESC NULLS LAST, o DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, source DESC NULLS LAST, granularity DESC NULLS LAST, "timestamp" DESC NULLS LAST) AS rk FROM u) WHERE rk = 1
), fs AS (SELECT * FROM mw),
fl1 AS (
  SELECT *, lag(close) OVER w AS prev_close, lag(close, 5) OVER w AS c5, lag(close, 22) OVER w AS c22,
         avg(volume) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS volume_rolling_mean,
         row_number() OVER w AS pos
  FROM fs WINDOW w AS (PARTITION BY symbol ORDER BY interval_start)
), fl2 AS (
  SELECT *, CASE WHEN prev_close IS NOT NULL AND prev_close <> 0 AND close / prev_close > 0
                  AND isfinite(close / prev_close) THEN ln(close / prev_close) END AS log_return
  FROM fl1
), fl3 AS (
  SELECT *, stddev_samp(log_return) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS realized_vol_5,
            stddev_samp(log_return) OVER (w ROWS BETWEEN 21 PRECEDING AND CURRENT ROW) AS realized_vol_22,
            stddev_samp(log_return) OVER (w ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) AS realized_vol_60
  FROM fl2 WINDOW w AS (PARTITION BY symbol ORDER BY interval_start)
), ff AS (
  SELECT *, lag(realized_vol_60, 1) OVER w AS lag_1_vol, lag(realized_vol_60, 5) OVER w AS lag_5_vol,
         CASE WHEN c5 IS NOT NULL AND c5 <> 0 AND close IS NOT NULL THEN (close - c5) / c5 END AS roc_5,
         CASE WHEN c22 IS NOT NULL AND c22 <> 0 AND close IS NOT NULL THEN (close - c22) / c22 END AS roc_22
  FROM fl3 WINDOW w AS (PARTITION BY symbol ORDER BY interval_start)
)
SELECT symbol, interval_start, log_return, realized_vol_5, realized_vol_22, realized_vol_60,
       lag_1_vol, lag_5_vol, volume_rolling_mean, roc_5, roc_22
FROM ff WHERE (symbol, interval_start) IN (SELECT symbol, interval_start FROM d)

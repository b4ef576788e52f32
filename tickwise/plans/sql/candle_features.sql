WITH ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY symbol, interval_start
      ORDER BY TRY_CAST("timestamp" AS TIMESTAMPTZ) DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST,
               open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, source DESC NULLS LAST,
               granularity DESC NULLS LAST, "timestamp" DESC NULLS LAST) AS rk
  FROM candles WHERE symbol IS NOT NULL AND interval_start IS NOT NULL
), s AS (SELECT * EXCLUDE (rk) FROM ranked WHERE rk = 1),
l1 AS (
  SELECT *, lag(close) OVER w AS prev_close, lag(close, 5) OVER w AS c5, lag(close, 22) OVER w AS c22,
         avg(volume) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS volume_rolling_mean
  FROM s WINDOW w AS (PARTITION BY symbol ORDER BY interval_start)
), l2 AS (
  SELECT *, CASE WHEN prev_close IS NOT NULL AND prev_close <> 0 AND close / prev_close > 0
                  AND isfinite(close / prev_close) THEN ln(close / prev_close) END AS log_return
  FROM l1
), l3 AS (
  SELECT *, stddev_samp(log_return) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS realized_vol_5,
            stddev_samp(log_return) OVER (w ROWS BETWEEN 21 PRECEDING AND CURRENT ROW) AS realized_vol_22,
            stddev_samp(log_return) OVER (w ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) AS realized_vol_60
  FROM l2 WINDOW w AS (PARTITION BY symbol ORDER BY interval_start)
), f AS (
  SELECT *, lag(realized_vol_60, 1) OVER w AS lag_1_vol, lag(realized_vol_60, 5) OVER w AS lag_5_vol,
         CASE WHEN c5 IS NOT NULL AND c5 <> 0 AND close IS NOT NULL THEN (close - c5) / c5 END AS roc_5,
         CASE WHEN c22 IS NOT NULL AND c22 <> 0 AND close IS NOT NULL THEN (close - c22) / c22 END AS roc_22
  FROM l3 WINDOW w AS (PARTITION BY symbol ORDER BY interval_start)
)
SELECT symbol, interval_start, log_return, realized_vol_5, realized_vol_22, realized_vol_60,
       lag_1_vol, lag_5_vol, volume_rolling_mean, roc_5, roc_22
FROM f

WITH p AS (
  SELECT symbol, interval_start, "timestamp",
    concat_ws(',',
      CASE WHEN symbol IS NULL OR interval_start IS NULL THEN 'null_key' END,
      CASE WHEN interval_start % 60 <> 0 THEN 'bad_minute' END,
      CASE WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL THEN 'null_value' END,
      CASE WHEN coalesce(open <= 0, false) OR coalesce(high <= 0, false) OR coalesce(low <= 0, false) OR coalesce(close <= 0, false) THEN 'non_positive_price' END,
      CASE WHEN coalesce(low > open, false) OR coalesce(low > close, false) OR coalesce(high < open, false) OR coalesce(high < close, false) THEN 'bad_range' END,
      CASE WHEN volume < 0 THEN 'negative_volume' END,
      CASE WHEN "timestamp" IS NULL OR NOT regexp_matches("timestamp", '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$')
                OR TRY_CAST("timestamp" AS TIMESTAMPTZ) IS NULL THEN 'bad_time' END,
      CASE WHEN granularity IS DISTINCT FROM '1m' THEN 'bad_granularity' END
    ) AS problems
  FROM candles
)
SELECT * FROM p WHERE problems <> ''

WITH t AS (
  SELECT DISTINCT ON (seq) * FROM trades WHERE trade_id IS NOT NULL AND symbol IS NOT NULL
), g AS (
  SELECT symbol, trade_id, count(*) AS deliveries, min(seq) AS first_seq, max(seq) AS last_seq,
         count(DISTINCT (trade_time, price, size, side)) AS versions,
         sum(coalesce(size, 0.0)) - arg_min(coalesce(size, 0.0), seq) AS extra_volume
  FROM t GROUP BY symbol, trade_id
)
SELECT symbol, trade_id, deliveries, first_seq, last_seq, versions = 1 AS same_values, extra_volume
FROM g WHERE deliveries >= 2

WITH t AS (
  SELECT DISTINCT ON (seq) * FROM trades
), used AS (
  SELECT *, (epoch_us(trade_time) - (epoch_us(trade_time) % 3600000000)) // 1000000 AS interval_start
  FROM t WHERE symbol IS NOT NULL AND trade_time IS NOT NULL AND price IS NOT NULL AND size IS NOT NULL
)
SELECT symbol, CAST(interval_start AS BIGINT) AS interval_start,
       arg_min(price, (trade_time, seq)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (trade_time, seq)) AS close, sum(size) AS volume, count(*) AS trade_count
FROM used GROUP BY symbol, interval_start

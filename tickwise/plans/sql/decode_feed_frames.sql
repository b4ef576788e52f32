WITH f AS (SELECT DISTINCT ON (frame_offset) * FROM feed_frames),
p AS (
  SELECT frame_offset, received_at, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS js FROM f
), c AS (
  SELECT frame_offset, received_at, js,
         CASE WHEN json_type(js, '$.channel') = 'VARCHAR' THEN json_extract_string(js, '$.channel') END AS channel
  FROM p
), e AS (
  SELECT frame_offset, received_at, channel, js,
         unnest(range(CAST(json_array_length(js, '$.events') AS BIGINT))) AS epos
  FROM c WHERE channel IN ('market_trades', 'heartbeats') AND json_type(js, '$.events') = 'ARRAY'
), ev AS (
  SELECT frame_offset, received_at, channel, epos, json_extract(js, '$.events[' || epos || ']') AS ej FROM e
), t AS (
  SELECT frame_offset, received_at, epos, ej, unnest(range(CAST(json_array_length(ej, '$.trades') AS BIGINT))) AS tpos
  FROM ev WHERE channel = 'market_trades' AND json_type(ej, '$.trades') = 'ARRAY'
), tr AS (
  SELECT frame_offset, received_at, epos, tpos, json_extract(ej, '$.trades[' || tpos || ']') AS tj FROM t
), typed AS (
  SELECT frame_offset, received_at, CAST(epos AS INTEGER) AS event_pos, CAST(tpos AS INTEGER) AS trade_pos,
    CASE WHEN json_type(tj, '$.trade_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(tj, '$.trade_id') AS BIGINT)
         WHEN json_type(tj, '$.trade_id') = 'VARCHAR' AND regexp_matches(json_extract_string(tj, '$.trade_id'), '^[+-]?[0-9]+$')
           THEN TRY_CAST(json_extract_string(tj, '$.trade_id') AS BIGINT) END AS trade_id,
    CASE WHEN json_type(tj, '$.product_id') = 'VARCHAR' THEN json_extract_string(tj, '$.product_id') END AS symbol,
    CASE WHEN json_type(tj, '$.time') = 'VARCHAR' AND regexp_matches(json_extract_string(tj, '$.time'), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$')
         THEN TRY_CAST(regexp_replace(json_extract_string(tj, '$.time'), '(\.[0-9]{6})[0-9]+', '\1') AS TIMESTAMPTZ) END AS trade_time,
    CASE WHEN json_type(tj, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR') THEN TRY_CAST(json_extract_string(tj, '$.price') AS DOUBLE) END AS price,
    CASE WHEN json_type(tj, '$.size') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR') THEN TRY_CAST(json_extract_string(tj, '$.size') AS DOUBLE) END AS size,
    json_extract_string(tj, '$.side') AS side
  FROM tr
), checked_trades AS (
  SELECT *, symbol IS NOT NULL AND trade_time IS NOT NULL AND price IS NOT NULL AND isfinite(price)
            AND size IS NOT NULL AND isfinite(size) AS accepted
  FROM typed
), acc AS (
  SELECT * FROM checked_trades WHERE accepted
), hb_first AS (
  SELECT frame_offset, arg_min(json_extract_string(ej, '$.current_time'), epos) AS ct
  FROM ev WHERE channel = 'heartbeats' AND length(json_extract_string(ej, '$.current_time')) > 0
  GROUP BY frame_offset
), hb_norm AS (
  SELECT frame_offset, regexp_replace(replace(ct, ' UTC', ''), ' m=\+.*$', '') AS s FROM hb_first
), hb_parts AS (
  SELECT frame_offset,
    regexp_extract(s, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})(\.(\d*))? ([+-]\d{4})$', 1) AS main,
    regexp_extract(s, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})(\.(\d*))? ([+-]\d{4})$', 3) AS frac,
    regexp_extract(s, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})(\.(\d*))? ([+-]\d{4})$', 4) AS tz
  FROM hb_norm
), hb AS (
  SELECT c.frame_offset, c.received_at,
    CASE WHEN hp.main <> '' THEN try_strptime(hp.main || '.' || rpad(left(hp.frac, 6), 6, '0') || ' ' || hp.tz,
                                              '%Y-%m-%d %H:%M:%S.%f %z') END AS heartbeat_time
  FROM c LEFT JOIN hb_parts hp USING (frame_offset) WHERE c.channel = 'heartbeats'
), hbm AS (
  SELECT frame_offset, received_at, heartbeat_time,
         CAST((epoch_us(heartbeat_time) - (epoch_us(heartbeat_time) % 60000000)) // 1000000 AS BIGINT) AS minute_start
  FROM hb
)
SELECT frame_offset, event_pos, trade_pos, trade_id, symbol, trade_time, price, size, side FROM acc

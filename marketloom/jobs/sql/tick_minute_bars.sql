WITH t AS (
  SELECT sym, session_date, timestamp, timestamp - timestamp % 60000 AS m, price FROM trade_ticks
  WHERE price IS NOT NULL AND (isfinite(price) OR isinf(price))
)
SELECT sym, CAST(session_date AS TIMESTAMP) + to_milliseconds(m) AS minute_start,
  arg_min(price, (timestamp, price)) AS open, max(price) AS high, min(price) AS low,
  arg_max(price, (timestamp, price)) AS close, count(*) AS tick_count
FROM t GROUP BY sym, session_date, m

WITH t AS (
  SELECT sym, session_date, timestamp, price FROM trade_ticks
  WHERE price IS NOT NULL AND (isfinite(price) OR isinf(price)) AND sym <> ''
    AND timestamp >= 34200000 AND timestamp < 57600000
)
SELECT session_date AS date, sym AS ticker,
  arg_min(price, (timestamp, price)) AS open, max(price) AS high, min(price) AS low,
  arg_max(price, (timestamp, price)) AS close, count(*) AS tick_count
FROM t GROUP BY sym, session_date

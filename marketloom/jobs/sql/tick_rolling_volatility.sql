WITH t AS (
  SELECT sym, CAST(session_date AS TIMESTAMP) + to_milliseconds(timestamp) AS ts, price
  FROM trade_ticks WHERE price IS NOT NULL AND (isfinite(price) OR isinf(price))
)
SELECT sym, ts, price, count(*) OVER w AS ticks,
  CASE WHEN min(price) OVER w = max(price) OVER w AND count(*) OVER w > 1 THEN 0 ELSE stddev_samp(price) OVER w END AS deviation
FROM t WINDOW w AS (PARTITION BY sym ORDER BY ts RANGE BETWEEN INTERVAL 5 MINUTE PRECEDING AND CURRENT ROW)

WITH t AS (
  SELECT sym, CAST(session_date AS TIMESTAMP) + to_milliseconds(timestamp) AS ts, price
  FROM trade_ticks WHERE price IS NOT NULL AND (isfinite(price) OR isinf(price))
), marked AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER w < INTERVAL 2 MINUTE THEN 0 ELSE 1 END AS starts
  FROM t WINDOW w AS (PARTITION BY sym ORDER BY ts)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY sym ORDER BY ts) AS burst FROM marked
)
SELECT sym, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS tick_count, min(price) AS low, max(price) AS high
FROM numbered GROUP BY sym, burst

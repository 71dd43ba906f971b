WITH t AS (
  SELECT DISTINCT sym, session_date, timestamp FROM trade_ticks WHERE timestamp >= 34200000 AND timestamp < 57600000
), spans AS (
  SELECT *, lead(timestamp) OVER (PARTITION BY sym, session_date ORDER BY timestamp) AS later FROM t
)
SELECT sym, session_date, CAST(session_date AS TIMESTAMP) + to_milliseconds(timestamp) AS silent_from,
  CAST(session_date AS TIMESTAMP) + to_milliseconds(later) AS silent_until
FROM spans WHERE coalesce(later, 57600000) - timestamp >= 1800000

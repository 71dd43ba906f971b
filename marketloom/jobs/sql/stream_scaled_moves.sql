-- with: daily_source, technicals_prelude
, t AS (
  SELECT session_date, CAST(session_date AS TIMESTAMP) + to_milliseconds(timestamp) AS ts, sym,
    CASE WHEN (isfinite(price) OR isinf(price)) THEN price END AS price
  FROM trade_ticks WHERE sym IN (SELECT ticker FROM tech)
), based AS (
  SELECT t.*, b.PX_LAST AS prev_close, b.STDEV_1D AS vol
  FROM t ASOF LEFT JOIN tech b ON b.ticker = t.sym AND b.date < t.session_date
)
SELECT ts, sym AS ticker, price, prev_close, price / nullif(prev_close, 0) - 1 AS move,
  (price / nullif(prev_close, 0) - 1) / nullif(vol, 0) AS move_scaled
FROM based

-- with: daily_source, technicals_prelude
, t AS (
  SELECT sym, session_date, timestamp, price FROM trade_ticks
  WHERE price IS NOT NULL AND (isfinite(price) OR isinf(price)) AND sym <> ''
    AND timestamp >= 34200000 AND timestamp < 57600000
), tb AS (
  SELECT sym AS ticker, session_date AS date, count(*) AS tick_count,
    arg_min(price, (timestamp, price)) AS tick_open, arg_max(price, (timestamp, price)) AS tick_close
  FROM t GROUP BY sym, session_date
)
SELECT tb.ticker, tb.date, tb.tick_count, tb.tick_open, m.open AS vendor_open, tb.tick_close, m.close AS vendor_close,
  tb.tick_close / nullif(m.close, 0) - 1 AS close_gap, tb.tick_open / nullif(m.open, 0) - 1 AS open_gap,
  m.ticker IS NOT NULL AS has_vendor_bar
FROM tb LEFT JOIN merged m ON m.ticker = tb.ticker AND m.date = tb.date

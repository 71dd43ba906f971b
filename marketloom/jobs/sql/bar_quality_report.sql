-- with: daily_source, technicals_prelude
, checked AS (
  SELECT ticker, date AS raw_date, open, high, low, close,
    length(date) = 8 AND regexp_full_match(date, '[0-9]+') AND try_strptime(date, '%Y%m%d') IS NOT NULL AS valid
  FROM daily_bars
), valid_days AS (
  SELECT ticker, CAST(try_strptime(raw_date, '%Y%m%d') AS DATE) AS d FROM checked WHERE valid
), spans AS (
  SELECT ticker, min(d) AS first_date, max(d) AS last_date FROM valid_days GROUP BY ticker
), repeated AS (
  SELECT ticker, count(*) AS n FROM (SELECT ticker, d FROM valid_days GROUP BY ticker, d HAVING count(*) >= 2) GROUP BY ticker
), missing AS (
  SELECT s.ticker, count(*) AS n
  FROM spans s JOIN cal c ON c.date > s.first_date AND c.date < s.last_date
  WHERE NOT EXISTS (SELECT 1 FROM valid_days v WHERE v.ticker = s.ticker AND v.d = c.date)
  GROUP BY s.ticker
), counts AS (
  SELECT ticker, count(*) AS rows,
    count(*) FILTER (WHERE valid IS NOT TRUE) AS bad_dates,
    count(*) FILTER (WHERE close IS NULL OR NOT (isfinite(close) OR isinf(close))) AS null_close,
    count(*) FILTER (WHERE open = 0 OR high = 0 OR low = 0 OR close = 0) AS zero_price,
    count(*) FILTER (WHERE high < low) AS high_below_low
  FROM checked GROUP BY ticker
)
SELECT c.ticker, c.rows, c.bad_dates, coalesce(r.n, 0) AS repeated_keys, s.first_date, s.last_date,
  coalesce(m.n, 0) AS missing_sessions, c.null_close, c.zero_price, c.high_below_low
FROM counts c LEFT JOIN spans s ON s.ticker = c.ticker LEFT JOIN repeated r ON r.ticker = c.ticker
LEFT JOIN missing m ON m.ticker = c.ticker

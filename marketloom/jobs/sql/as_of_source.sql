WITH snaps AS (
  SELECT CAST(strptime(date, '%Y%m%d') AS DATE) AS day, * FROM open_snapshots
  WHERE length(date) = 8 AND regexp_full_match(date, '[0-9]+') AND try_strptime(date, '%Y%m%d') IS NOT NULL
), run_date AS (
  SELECT max(day) AS d FROM snaps WHERE day <= DATE '2024-06-30'
), raw_bars AS (
  SELECT date, ticker, open, high, low, close FROM daily_bars
  WHERE CAST(try_strptime(date, '%Y%m%d') AS DATE) < (SELECT d FROM run_date)
  UNION ALL
  SELECT date, ticker, open, high, low, close FROM snaps WHERE day = (SELECT d FROM run_date)
)

WITH snap_dates AS (
  SELECT max(CAST(strptime(date, '%Y%m%d') AS DATE)) AS d FROM open_snapshots
  WHERE length(date) = 8 AND regexp_full_match(date, '[0-9]+') AND try_strptime(date, '%Y%m%d') IS NOT NULL
), raw_bars AS (
  SELECT date, ticker, open, high, low, close FROM daily_bars
  UNION ALL
  SELECT date, ticker, open, high, low, close FROM open_snapshots
  WHERE length(date) = 8 AND regexp_full_match(date, '[0-9]+') AND try_strptime(date, '%Y%m%d') IS NOT NULL
    AND CAST(strptime(date, '%Y%m%d') AS DATE) = (SELECT d FROM snap_dates)
)

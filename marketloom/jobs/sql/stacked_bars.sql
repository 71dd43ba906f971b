SELECT date, ticker, open, high, low, close, volume FROM daily_bars
UNION ALL
SELECT date, ticker, open, high, low, close, volume FROM open_snapshots
WHERE length(date) = 8 AND regexp_full_match(date, '[0-9]+') AND try_strptime(date, '%Y%m%d') IS NOT NULL
  AND CAST(strptime(date, '%Y%m%d') AS DATE) = (
    SELECT max(CAST(strptime(date, '%Y%m%d') AS DATE)) FROM open_snapshots
    WHERE length(date) = 8 AND regexp_full_match(date, '[0-9]+') AND try_strptime(date, '%Y%m%d') IS NOT NULL)

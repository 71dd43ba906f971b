SELECT DISTINCT ticker FROM daily_bars
WHERE length(date) = 8 AND regexp_full_match(date, '[0-9]+') AND try_strptime(date, '%Y%m%d') IS NOT NULL
  AND ticker IN (SELECT ticker FROM instruments WHERE kind = 'etf' AND in_universe)

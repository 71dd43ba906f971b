WITH valid AS (
  SELECT CAST(strptime(date, '%Y%m%d') AS DATE) AS d, ticker, open, captured_at FROM open_snapshots
  WHERE length(date) = 8 AND regexp_full_match(date, '[0-9]+') AND try_strptime(date, '%Y%m%d') IS NOT NULL
), vix AS (
  SELECT * FROM valid WHERE ticker = 'VIX' AND d = (SELECT max(d) FROM valid)
)
SELECT d AS date, CASE WHEN isfinite(open) OR isinf(open) THEN open END AS open
FROM vix ORDER BY captured_at, open NULLS LAST LIMIT 1

WITH valid AS (
  SELECT * FROM open_snapshots
  WHERE length(date) = 8 AND regexp_full_match(date, '[0-9]+') AND try_strptime(date, '%Y%m%d') IS NOT NULL
)
SELECT CAST(strptime(date, '%Y%m%d') AS DATE) AS date, ticker,
  CASE WHEN isfinite(open) OR isinf(open) THEN open END AS open,
  CASE WHEN isfinite(high) OR isinf(high) THEN high END AS high,
  CASE WHEN isfinite(low) OR isinf(low) THEN low END AS low,
  CASE WHEN isfinite(close) OR isinf(close) THEN close END AS close
FROM valid WHERE CAST(strptime(date, '%Y%m%d') AS DATE) = (SELECT max(CAST(strptime(date, '%Y%m%d') AS DATE)) FROM valid)

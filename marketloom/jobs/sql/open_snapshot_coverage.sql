WITH valid AS (
  SELECT CAST(strptime(date, '%Y%m%d') AS DATE) AS d, ticker, open FROM open_snapshots
  WHERE length(date) = 8 AND regexp_full_match(date, '[0-9]+') AND try_strptime(date, '%Y%m%d') IS NOT NULL
), latest AS (
  SELECT * FROM valid WHERE d = (SELECT max(d) FROM valid)
)
SELECT i.ticker, count(l.ticker) AS captures, coalesce(bool_or(isfinite(l.open) OR isinf(l.open)), false) AS has_open
FROM instruments i LEFT JOIN latest l ON l.ticker = i.ticker
WHERE (i.kind = 'etf' AND i.in_universe) OR i.kind = 'index'
GROUP BY i.ticker

WITH valid AS (
  SELECT CAST(strptime(date, '%Y%m%d') AS DATE) AS d, ticker, captured_at, CASE WHEN (isfinite(open) OR isinf(open)) THEN open END AS open
  FROM open_snapshots
  WHERE length(date) = 8 AND regexp_full_match(date, '[0-9]+') AND try_strptime(date, '%Y%m%d') IS NOT NULL
), opens AS (
  SELECT ticker, open, row_number() OVER (PARTITION BY ticker ORDER BY captured_at, open NULLS LAST) AS rn
  FROM valid WHERE d = (SELECT max(d) FROM valid)
), held AS (
  SELECT p.account, p.ticker, (SELECT min(kind) FROM instruments i WHERE i.ticker = p.ticker) AS kind,
    CASE WHEN (isfinite(p.shares * o.open) OR isinf(p.shares * o.open)) THEN p.shares * o.open END AS x
  FROM account_positions p LEFT JOIN opens o ON o.ticker = p.ticker AND o.rn = 1
  WHERE p.sec_type = 'STK' AND (p.shares IS NULL OR p.shares <> 0)
    AND p.ticker IN (SELECT ticker FROM instruments WHERE tradable)
), levels AS (
  SELECT 'account,ticker' AS level, account, ticker, NULL AS kind, x FROM held
  UNION ALL SELECT 'account,kind', account, NULL, kind, x FROM held
  UNION ALL SELECT 'account', account, NULL, NULL, x FROM held
  UNION ALL SELECT 'ticker', NULL, ticker, NULL, x FROM held
  UNION ALL SELECT 'kind', NULL, NULL, kind, x FROM held
  UNION ALL SELECT 'all', NULL, NULL, NULL, x FROM held
)
SELECT level, account, ticker, kind, count(*) AS positions, count(*) - count(x) AS unpriced,
  coalesce(sum(x), 0) AS net, coalesce(sum(abs(x)), 0) AS gross
FROM levels GROUP BY level, account, ticker, kind

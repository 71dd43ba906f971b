WITH valid AS (
  SELECT CAST(strptime(date, '%Y%m%d') AS DATE) AS d, ticker, captured_at,
    CASE WHEN isfinite(open) OR isinf(open) THEN open END AS open
  FROM open_snapshots
  WHERE length(date) = 8 AND regexp_full_match(date, '[0-9]+') AND try_strptime(date, '%Y%m%d') IS NOT NULL
), ranked AS (
  SELECT ticker, open, row_number() OVER (PARTITION BY ticker ORDER BY captured_at, open NULLS LAST) AS rn
  FROM valid WHERE d = (SELECT max(d) FROM valid)
), held AS (
  SELECT account, ticker, shares FROM account_positions
  WHERE sec_type = 'STK' AND (shares IS NULL OR shares <> 0)
    AND ticker IN (SELECT ticker FROM instruments WHERE tradable)
)
SELECT h.account, h.ticker, h.shares, r.open, h.shares * r.open AS exposure
FROM held h LEFT JOIN ranked r ON r.ticker = h.ticker AND r.rn = 1

-- with: daily_source, technicals_prelude
, valid AS (
  SELECT CAST(strptime(date, '%Y%m%d') AS DATE) AS d, ticker, captured_at,
    CASE WHEN isfinite(open) OR isinf(open) THEN open END AS open
  FROM open_snapshots
  WHERE length(date) = 8 AND regexp_full_match(date, '[0-9]+') AND try_strptime(date, '%Y%m%d') IS NOT NULL
), opens AS (
  SELECT ticker, open, row_number() OVER (PARTITION BY ticker ORDER BY captured_at, open NULLS LAST) AS rn
  FROM valid WHERE d = (SELECT max(d) FROM valid)
), held AS (
  SELECT p.account, p.ticker, CASE WHEN NOT isnan(p.shares * o.open) THEN p.shares * o.open END AS exposure
  FROM account_positions p LEFT JOIN opens o ON o.ticker = p.ticker AND o.rn = 1
  WHERE p.sec_type = 'STK' AND (p.shares IS NULL OR p.shares <> 0)
    AND p.ticker IN (SELECT ticker FROM instruments WHERE tradable)
), days AS (
  SELECT DISTINCT date FROM tech ORDER BY date DESC LIMIT 250
), daily AS (
  SELECT h.account, d.date, sum(coalesce(h.exposure * t.CHG_PCT_1D / 100, 0)) AS change
  FROM held h CROSS JOIN days d LEFT JOIN tech t ON t.ticker = h.ticker AND t.date = d.date
  GROUP BY ALL
), risk AS (
  SELECT account, stddev_samp(change) AS deviation, min(change) AS worst_change, arg_min(date, (change, date)) AS worst_date
  FROM daily GROUP BY account
), totals AS (
  SELECT account, count(*) AS positions, count(*) - count(exposure) AS unpriced, coalesce(sum(exposure), 0) AS exposure
  FROM held GROUP BY account
)
SELECT account, positions, unpriced, exposure, deviation, worst_change, worst_date
FROM totals LEFT JOIN risk USING (account)

-- with: daily_source, technicals_prelude
, s AS (
  SELECT max(session_date) AS day FROM trade_ticks
), closes AS (
  SELECT ticker, arg_max(close, date) AS prev_close FROM merged WHERE close IS NOT NULL AND date < (SELECT day FROM s) GROUP BY ticker
), held AS (
  SELECT account, ticker, CASE WHEN (isfinite(shares) OR isinf(shares)) THEN shares END AS shares FROM account_positions
  WHERE sec_type = 'STK' AND (shares IS NULL OR shares <> 0) AND ticker IN (SELECT ticker FROM instruments WHERE tradable)
), minutes AS (
  SELECT 34200000 + 60000 * n AS m FROM range(390) r(n)
), prices AS (
  SELECT h.ticker, m, (
    SELECT arg_max(price, (timestamp, price)) FROM trade_ticks
    WHERE sym = h.ticker AND session_date = (SELECT day FROM s) AND timestamp >= 34200000 AND timestamp < m + 60000
      AND price IS NOT NULL AND (isfinite(price) OR isinf(price))) AS price
  FROM (SELECT DISTINCT ticker FROM held) h CROSS JOIN minutes
), valued AS (
  SELECT account, m, shares * (price - prev_close) AS gain FROM held JOIN prices USING (ticker) LEFT JOIN closes USING (ticker)
)
SELECT account, CAST((SELECT day FROM s) AS TIMESTAMP) + to_milliseconds(m) AS minute_start,
  coalesce(sum(gain), 0) AS gain, count(*) - count(gain) AS unpriced
FROM valued GROUP BY account, m

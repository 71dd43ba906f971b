-- with: daily_source, technicals_prelude
, t AS (
  SELECT * FROM trade_ticks
  WHERE price IS NOT NULL AND (isfinite(price) OR isinf(price)) AND timestamp >= 34200000 AND timestamp < 57600000
    AND sym IN (SELECT ticker FROM merged) AND sym <> ''
), ticked AS (
  SELECT sym AS ticker, session_date AS date, arg_min(price, (timestamp, price)) AS o, max(price) AS h, min(price) AS l,
    arg_max(price, (timestamp, price)) AS c
  FROM t GROUP BY sym, session_date
)
SELECT ticker, date, coalesce(open, o) AS open, coalesce(high, h) AS high, coalesce(low, l) AS low, coalesce(close, c) AS close,
  (open IS NULL AND o IS NOT NULL) OR (high IS NULL AND h IS NOT NULL) OR (low IS NULL AND l IS NOT NULL)
    OR (close IS NULL AND c IS NOT NULL) AS from_ticks
FROM merged FULL JOIN ticked USING (ticker, date)

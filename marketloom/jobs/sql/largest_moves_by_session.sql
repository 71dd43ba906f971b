-- with: daily_source, technicals_prelude
, ranked AS (
  SELECT date, ticker, CHG_PCT_1D, CAST(row_number() OVER (PARTITION BY date ORDER BY abs(CHG_PCT_1D) DESC, ticker) AS INTEGER) AS rank
  FROM tech WHERE ticker <> 'VIX' AND CHG_PCT_1D <> 0
)
SELECT date, rank, ticker, CHG_PCT_1D FROM ranked WHERE rank <= 10

-- with: stacked_source, technicals_prelude, features_prelude, matrix_prelude
, wide AS (
  SELECT ticker, year(date) AS year, TOTAL_RETURN_5D_FWD_SCALED AS label, * EXCLUDE (ticker, date, TOTAL_RETURN_5D_FWD_SCALED)
  FROM chosen WHERE date BETWEEN DATE '2019-01-01' AND DATE '2024-12-31'
), long AS (
  FROM wide UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (ticker, year, label))))
), pairs AS (
  SELECT * FROM long WHERE value IS NOT NULL AND label IS NOT NULL
), ranked AS (
  SELECT ticker, year, feature,
    rank() OVER (g ORDER BY value) + (count(*) OVER (PARTITION BY ticker, year, feature, value) - 1) / 2.0 AS x,
    rank() OVER (g ORDER BY label) + (count(*) OVER (PARTITION BY ticker, year, feature, label) - 1) / 2.0 AS y
  FROM pairs WINDOW g AS (PARTITION BY ticker, year, feature)
), correlated AS (
  SELECT ticker, year, feature, count(*) AS pairs,
    CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x, y) END AS rank_correlation
  FROM ranked GROUP BY ALL
)
SELECT k.ticker, CAST(k.year AS INTEGER) AS year, k.feature, coalesce(c.pairs, 0) AS pairs, c.rank_correlation
FROM (SELECT DISTINCT ticker, year, feature FROM long) k LEFT JOIN correlated c USING (ticker, year, feature)

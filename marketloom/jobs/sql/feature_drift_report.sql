-- with: stacked_source, technicals_prelude, features_prelude, matrix_prelude
, sliced AS (
  SELECT * FROM chosen WHERE date BETWEEN DATE '2019-01-01' AND DATE '2024-12-31'
), long AS (
  SELECT date, 'TOTAL_RETURN_1D_BK_0D_SCALED' AS field, TOTAL_RETURN_1D_BK_0D_SCALED AS value FROM sliced
  UNION ALL SELECT date, 'TOTAL_RETURN_5D_BK_0D_SCALED' AS field, TOTAL_RETURN_5D_BK_0D_SCALED AS value FROM sliced
  UNION ALL SELECT date, 'TOTAL_RETURN_5D_BK_5D_SCALED' AS field, TOTAL_RETURN_5D_BK_5D_SCALED AS value FROM sliced
  UNION ALL SELECT date, 'PX_LAST_TO_MOV_AVG_5D' AS field, PX_LAST_TO_MOV_AVG_5D AS value FROM sliced
  UNION ALL SELECT date, 'PX_LAST_TO_MOV_AVG_10D' AS field, PX_LAST_TO_MOV_AVG_10D AS value FROM sliced
  UNION ALL SELECT date, 'VIX_CHG_PCT_1D' AS field, VIX_CHG_PCT_1D AS value FROM sliced
  UNION ALL SELECT date, 'VIX_PX_LAST_TO_MOV_AVG_10D' AS field, VIX_PX_LAST_TO_MOV_AVG_10D AS value FROM sliced
  UNION ALL SELECT date, 'OPEN_TO_YDAY_CLOSE_RETURN_SCALED' AS field, OPEN_TO_YDAY_CLOSE_RETURN_SCALED AS value FROM sliced
  UNION ALL SELECT date, 'VIX_OPEN' AS field, VIX_OPEN AS value FROM sliced
  UNION ALL SELECT date, 'TOTAL_RETURN_5D_FWD_SCALED' AS field, TOTAL_RETURN_5D_FWD_SCALED AS value FROM sliced
)
SELECT field, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS rows,
  count(*) FILTER (WHERE value IS NULL) AS nulls, avg(value) AS mean, stddev_samp(value) AS stddev,
  min(value) AS min, max(value) AS max
FROM long GROUP BY field, CAST(date_trunc('month', date) AS DATE)

-- with: daily_source, technicals_prelude
SELECT date,
  max(CASE WHEN ticker = 'VIX' THEN PX_LAST END) AS VIX_PX_LAST, max(CASE WHEN ticker = 'VIX' THEN CHG_PCT_1D END) AS VIX_CHG_PCT_1D,
  max(CASE WHEN ticker = 'QMKT' THEN PX_LAST END) AS QMKT_PX_LAST, max(CASE WHEN ticker = 'QMKT' THEN CHG_PCT_1D END) AS QMKT_CHG_PCT_1D,
  max(CASE WHEN ticker = 'BNDL' THEN PX_LAST END) AS BNDL_PX_LAST, max(CASE WHEN ticker = 'BNDL' THEN CHG_PCT_1D END) AS BNDL_CHG_PCT_1D,
  max(CASE WHEN ticker = 'ERGY' THEN PX_LAST END) AS ERGY_PX_LAST, max(CASE WHEN ticker = 'ERGY' THEN CHG_PCT_1D END) AS ERGY_CHG_PCT_1D,
  max(CASE WHEN ticker = 'TCHX' THEN PX_LAST END) AS TCHX_PX_LAST, max(CASE WHEN ticker = 'TCHX' THEN CHG_PCT_1D END) AS TCHX_CHG_PCT_1D
FROM tech GROUP BY date

-- with: daily_source, technicals_prelude, features_prelude
SELECT ticker, date, VIX_PX_LAST_TO_MOV_AVG_5D, VIX_PX_LAST_TO_MOV_AVG_10D, VIX_PX_LAST_TO_MOV_AVG_30D,
  VIX_PX_LAST_TO_MOV_AVG_60D, VIX_PX_LAST_TO_MOV_AVG_100D, VIX_PX_LAST, VIX_CHG_PCT_1D FROM etf

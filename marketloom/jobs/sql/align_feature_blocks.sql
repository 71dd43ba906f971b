-- with: daily_source, technicals_prelude, features_prelude
SELECT ticker, date, R5_0 AS TOTAL_RETURN_5D_BK_0D, PTMA5 AS PX_LAST_TO_MOV_AVG_5D, VIX_CHG_PCT_1D FROM etf

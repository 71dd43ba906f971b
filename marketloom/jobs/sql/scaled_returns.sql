-- with: daily_source, technicals_prelude, features_prelude
SELECT ticker, date, R5_0S AS TOTAL_RETURN_5D_BK_0D_SCALED, R5_5S AS TOTAL_RETURN_5D_BK_5D_SCALED, R5_10S AS TOTAL_RETURN_5D_BK_10D_SCALED, F5S AS TOTAL_RETURN_5D_FWD_SCALED FROM etf

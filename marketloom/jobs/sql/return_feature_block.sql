-- with: daily_source, technicals_prelude, features_prelude
SELECT ticker, date,
  R1_0 AS TOTAL_RETURN_1D_BK_0D, R1_1 AS TOTAL_RETURN_1D_BK_1D, R1_2 AS TOTAL_RETURN_1D_BK_2D, F1 AS TOTAL_RETURN_1D_FWD,
  R5_0 AS TOTAL_RETURN_5D_BK_0D, R5_5 AS TOTAL_RETURN_5D_BK_5D, R5_10 AS TOTAL_RETURN_5D_BK_10D, F5 AS TOTAL_RETURN_5D_FWD,
  R1_0S AS TOTAL_RETURN_1D_BK_0D_SCALED, R1_1S AS TOTAL_RETURN_1D_BK_1D_SCALED, R1_2S AS TOTAL_RETURN_1D_BK_2D_SCALED, F1S AS TOTAL_RETURN_1D_FWD_SCALED,
  R5_0S AS TOTAL_RETURN_5D_BK_0D_SCALED, R5_5S AS TOTAL_RETURN_5D_BK_5D_SCALED, R5_10S AS TOTAL_RETURN_5D_BK_10D_SCALED, F5S AS TOTAL_RETURN_5D_FWD_SCALED
FROM etf

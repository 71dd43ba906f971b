-- with: daily_source, technicals_prelude, features_prelude
SELECT ticker, date, lag(PX_LAST) OVER w AS PX_LAST, lag(CHG_PCT_1D) OVER w AS CHG_PCT_1D,
  lag(R5_0S) OVER w AS TOTAL_RETURN_5D_BK_0D_SCALED, lag(F5S) OVER w AS TOTAL_RETURN_5D_FWD_SCALED
FROM etf WINDOW w AS (PARTITION BY ticker ORDER BY date)

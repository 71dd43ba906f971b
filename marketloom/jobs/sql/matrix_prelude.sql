, shifted AS (
  SELECT ticker, date,
    lag(R1_0S) OVER w AS TOTAL_RETURN_1D_BK_0D_SCALED,
    lag(R5_0S) OVER w AS TOTAL_RETURN_5D_BK_0D_SCALED,
    lag(R5_5S) OVER w AS TOTAL_RETURN_5D_BK_5D_SCALED,
    lag(PTMA5) OVER w AS PX_LAST_TO_MOV_AVG_5D,
    lag(PTMA10) OVER w AS PX_LAST_TO_MOV_AVG_10D,
    lag(VIX_CHG_PCT_1D) OVER w AS VIX_CHG_PCT_1D,
    lag(VIX_PX_LAST_TO_MOV_AVG_10D) OVER w AS VIX_PX_LAST_TO_MOV_AVG_10D,
    GAPS AS OPEN_TO_YDAY_CLOSE_RETURN_SCALED,
    VIX_OPEN,
    lag(F5S) OVER w AS TOTAL_RETURN_5D_FWD_SCALED
  FROM etf
  WINDOW w AS (PARTITION BY ticker ORDER BY date)
), chosen AS (
  SELECT * FROM shifted
  WHERE ticker IN (SELECT ticker FROM shifted GROUP BY ticker HAVING count(TOTAL_RETURN_5D_FWD_SCALED) > 0)
), complete AS (
  SELECT date, count(*) AS tickers FROM chosen GROUP BY date
  HAVING bool_and(TOTAL_RETURN_1D_BK_0D_SCALED IS NOT NULL AND TOTAL_RETURN_5D_BK_0D_SCALED IS NOT NULL
    AND TOTAL_RETURN_5D_BK_5D_SCALED IS NOT NULL AND PX_LAST_TO_MOV_AVG_5D IS NOT NULL
    AND PX_LAST_TO_MOV_AVG_10D IS NOT NULL AND VIX_CHG_PCT_1D IS NOT NULL
    AND VIX_PX_LAST_TO_MOV_AVG_10D IS NOT NULL AND OPEN_TO_YDAY_CLOSE_RETURN_SCALED IS NOT NULL
    AND VIX_OPEN IS NOT NULL AND TOTAL_RETURN_5D_FWD_SCALED IS NOT NULL)
)

, univ AS (
  SELECT DISTINCT ticker FROM instruments WHERE kind = 'etf' AND in_universe
), fx AS (
  SELECT ticker, date, open, close, PX_LAST, CHG_PCT_1D,
    MOV_AVG_5D, MOV_AVG_10D, MOV_AVG_30D, MOV_AVG_60D, MOV_AVG_100D, STDEV_1D,
    close / nullif(lag(close, 1) OVER w, 0) - 1 AS R1_0,
    lag(close, 1) OVER w / nullif(lag(close, 2) OVER w, 0) - 1 AS R1_1,
    lag(close, 2) OVER w / nullif(lag(close, 3) OVER w, 0) - 1 AS R1_2,
    (lead(close, 1) OVER w / nullif(close, 0) - 1) - (lead(open, 1) OVER w / nullif(close, 0) - 1) AS F1,
    close / nullif(lag(close, 5) OVER w, 0) - 1 AS R5_0,
    lag(close, 5) OVER w / nullif(lag(close, 10) OVER w, 0) - 1 AS R5_5,
    lag(close, 10) OVER w / nullif(lag(close, 15) OVER w, 0) - 1 AS R5_10,
    (lead(close, 5) OVER w / nullif(close, 0) - 1) - (lead(open, 1) OVER w / nullif(close, 0) - 1) AS F5,
    lead(close, 5) OVER w / nullif(close, 0) - 1 AS RAW_F5,
    open / nullif(lag(close, 1) OVER w, 0) - 1 AS GAP,
    close / nullif(open, 0) - 1 AS INTRA
  FROM tech
  WINDOW w AS (PARTITION BY ticker ORDER BY date)
), feats AS (
  SELECT *,
    R1_0 / nullif(sqrt(1) * STDEV_1D, 0) AS R1_0S,
    R1_1 / nullif(sqrt(1) * STDEV_1D, 0) AS R1_1S,
    R1_2 / nullif(sqrt(1) * STDEV_1D, 0) AS R1_2S,
    F1 / nullif(sqrt(1) * STDEV_1D, 0) AS F1S,
    R5_0 / nullif(sqrt(5) * STDEV_1D, 0) AS R5_0S,
    R5_5 / nullif(sqrt(5) * STDEV_1D, 0) AS R5_5S,
    R5_10 / nullif(sqrt(5) * STDEV_1D, 0) AS R5_10S,
    F5 / nullif(sqrt(5) * STDEV_1D, 0) AS F5S,
    GAP / nullif(STDEV_1D, 0) AS GAPS,
    INTRA / nullif(STDEV_1D, 0) AS INTRAS,
    1 / nullif(MOV_AVG_5D / nullif(PX_LAST, 0), 0) - 1 AS PTMA5,
    1 / nullif(MOV_AVG_10D / nullif(PX_LAST, 0), 0) - 1 AS PTMA10,
    1 / nullif(MOV_AVG_30D / nullif(PX_LAST, 0), 0) - 1 AS PTMA30,
    1 / nullif(MOV_AVG_60D / nullif(PX_LAST, 0), 0) - 1 AS PTMA60,
    1 / nullif(MOV_AVG_100D / nullif(PX_LAST, 0), 0) - 1 AS PTMA100
  FROM fx
), vixc AS (
  SELECT date, PTMA5 AS VIX_PX_LAST_TO_MOV_AVG_5D, PTMA10 AS VIX_PX_LAST_TO_MOV_AVG_10D,
    PTMA30 AS VIX_PX_LAST_TO_MOV_AVG_30D, PTMA60 AS VIX_PX_LAST_TO_MOV_AVG_60D,
    PTMA100 AS VIX_PX_LAST_TO_MOV_AVG_100D, PX_LAST AS VIX_PX_LAST, CHG_PCT_1D AS VIX_CHG_PCT_1D
  FROM feats WHERE ticker = 'VIX'
), vixo AS (
  SELECT date, GAP AS VIX_OPEN_TO_YDAY_CLOSE_RETURN, GAPS AS VIX_OPEN_TO_YDAY_CLOSE_RETURN_SCALED,
    INTRA AS VIX_CLOSE_TO_OPEN_RETURN, INTRAS AS VIX_CLOSE_TO_OPEN_RETURN_SCALED,
    STDEV_1D AS VIX_STDEV_1D, open / 100 AS VIX_OPEN
  FROM feats WHERE ticker = 'VIX'
), etf AS (
  SELECT f.*, c.* EXCLUDE (date), o.* EXCLUDE (date)
  FROM feats f
  JOIN univ u ON u.ticker = f.ticker
  LEFT JOIN vixc c ON c.date = f.date
  LEFT JOIN vixo o ON o.date = f.date
)

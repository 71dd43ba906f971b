-- with: daily_source, technicals_prelude, features_prelude
SELECT ticker, date, GAP AS OPEN_TO_YDAY_CLOSE_RETURN, GAPS AS OPEN_TO_YDAY_CLOSE_RETURN_SCALED,
  INTRA AS CLOSE_TO_OPEN_RETURN, INTRAS AS CLOSE_TO_OPEN_RETURN_SCALED, STDEV_1D, open AS OPEN,
  VIX_OPEN_TO_YDAY_CLOSE_RETURN, VIX_OPEN_TO_YDAY_CLOSE_RETURN_SCALED, VIX_CLOSE_TO_OPEN_RETURN, VIX_CLOSE_TO_OPEN_RETURN_SCALED, VIX_STDEV_1D, VIX_OPEN
FROM etf

-- with: daily_source, technicals_prelude, features_prelude
SELECT ticker, date, GAPS AS OPEN_TO_YDAY_CLOSE_RETURN_SCALED, INTRAS AS CLOSE_TO_OPEN_RETURN_SCALED, STDEV_1D, open AS OPEN FROM feats

-- with: daily_source, technicals_prelude, features_prelude
SELECT ticker, date, GAP AS OPEN_TO_YDAY_CLOSE_RETURN FROM feats

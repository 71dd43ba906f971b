-- with: daily_source, technicals_prelude, features_prelude
SELECT ticker, date, INTRA AS CLOSE_TO_OPEN_RETURN FROM feats

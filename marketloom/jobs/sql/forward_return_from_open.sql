-- with: daily_source, technicals_prelude, features_prelude
SELECT ticker, date, F5 AS TOTAL_RETURN_5D_FWD FROM etf

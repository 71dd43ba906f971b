-- with: daily_source, technicals_prelude, features_prelude
SELECT ticker, date, R5_0 AS TOTAL_RETURN_5D_BK_0D FROM etf

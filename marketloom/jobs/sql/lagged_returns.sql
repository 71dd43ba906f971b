-- with: daily_source, technicals_prelude, features_prelude
SELECT ticker, date, R5_5 AS TOTAL_RETURN_5D_BK_5D, R5_10 AS TOTAL_RETURN_5D_BK_10D FROM etf

-- with: daily_source, technicals_prelude
SELECT ticker, date, CHG_PCT_1D FROM changes

-- with: daily_source, technicals_prelude
SELECT ticker, CHG_PCT_1D FROM tech WHERE date = (SELECT max(date) FROM tech)

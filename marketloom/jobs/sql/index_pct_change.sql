-- with: daily_source, technicals_prelude
SELECT date, CHG_PCT_1D FROM changes WHERE ticker = 'VIX'

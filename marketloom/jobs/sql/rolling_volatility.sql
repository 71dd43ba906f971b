-- with: daily_source, technicals_prelude
SELECT ticker, date, STDEV_1D FROM tech

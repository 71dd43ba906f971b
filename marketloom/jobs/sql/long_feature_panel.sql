-- with: daily_source, technicals_prelude
SELECT ticker, date, 'CHG_PCT_1D' AS field, CHG_PCT_1D AS value FROM tech
UNION ALL SELECT ticker, date, 'MOV_AVG_5D', MOV_AVG_5D FROM tech
UNION ALL SELECT ticker, date, 'STDEV_1D', STDEV_1D FROM tech

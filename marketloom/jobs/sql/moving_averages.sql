-- with: daily_source, technicals_prelude
SELECT ticker, date, MOV_AVG_5D, MOV_AVG_10D, MOV_AVG_30D, MOV_AVG_60D, MOV_AVG_100D FROM tech

-- with: daily_source, technicals_prelude
SELECT ticker, date, open, high, low, close, PX_LAST, CHG_PCT_1D,
       MOV_AVG_5D, MOV_AVG_10D, MOV_AVG_30D, MOV_AVG_60D, MOV_AVG_100D, STDEV_1D
FROM tech

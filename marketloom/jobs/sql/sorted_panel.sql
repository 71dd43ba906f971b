-- with: daily_source, technicals_prelude
SELECT ticker, date, CHG_PCT_1D, MOV_AVG_100D, MOV_AVG_10D, MOV_AVG_30D, MOV_AVG_5D, MOV_AVG_60D,
       PX_LAST, STDEV_1D, close, high, low, open
FROM tech ORDER BY date, ticker COLLATE "C"

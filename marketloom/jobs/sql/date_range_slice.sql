-- with: daily_source, technicals_prelude
SELECT ticker, date, PX_LAST, CHG_PCT_1D, MOV_AVG_100D, STDEV_1D FROM tech WHERE date BETWEEN DATE '2020-01-01' AND DATE '2020-12-31'

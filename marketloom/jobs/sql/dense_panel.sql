-- with: daily_source, technicals_prelude
SELECT ticker, date, open, high, low, close FROM dense

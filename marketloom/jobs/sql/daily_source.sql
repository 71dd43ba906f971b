WITH raw_bars AS (
  SELECT date, ticker, open, high, low, close FROM daily_bars
)

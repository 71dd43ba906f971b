-- with: daily_source, technicals_prelude
SELECT date, unchanged, tickers, unchanged = tickers AS all_unchanged FROM day_counts

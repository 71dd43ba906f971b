-- with: stacked_source, technicals_prelude, features_prelude, matrix_prelude
SELECT date, tickers FROM complete

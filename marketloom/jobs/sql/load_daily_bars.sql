-- with: daily_source, technicals_prelude
SELECT date, ticker, open, high, low, close, close AS PX_LAST, close AS TOT_RETURN_INDEX_GROSS_DVD
FROM bars WHERE ticker IS NOT NULL AND ticker <> ''

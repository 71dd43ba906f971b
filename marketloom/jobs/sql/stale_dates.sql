-- with: daily_source, technicals_prelude
SELECT date, CAST(isodow(date) AS INTEGER) AS weekday FROM stale

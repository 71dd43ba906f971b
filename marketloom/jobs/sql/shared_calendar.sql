-- with: daily_source, technicals_prelude
SELECT date, CAST(row_number() OVER (ORDER BY date) AS INTEGER) AS session_index FROM cal

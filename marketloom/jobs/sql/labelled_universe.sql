-- with: stacked_source, technicals_prelude, features_prelude, matrix_prelude
SELECT DISTINCT ticker FROM chosen

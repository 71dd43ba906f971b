-- with: stacked_source, technicals_prelude, features_prelude, matrix_prelude
SELECT * FROM chosen WHERE date BETWEEN DATE '2019-01-01' AND DATE '2024-12-31'

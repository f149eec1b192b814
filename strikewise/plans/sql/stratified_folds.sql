-- uses: feature_vectors
SELECT strategy, symbol, quote_date, dte, label,
  (ntile(5) OVER (PARTITION BY strategy, label ORDER BY quote_date, dte, symbol) - 1)::INT AS fold
FROM feature_vectors
WHERE split = 'train'

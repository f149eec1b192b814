-- uses: slice_features, strategies, best_bucket
SELECT strategy, symbol, quote_date, dte, split, label, features
FROM slice_features
JOIN strategies USING (side)
JOIN best_bucket USING (strategy, symbol, quote_date, dte)
WHERE features IS NOT NULL

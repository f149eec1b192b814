-- uses: score_stored_models, strategy_buckets
SELECT strategy, symbol, quote_date, dte, moneyness, legs, win_rate
FROM score_stored_models JOIN strategy_buckets USING (strategy, symbol, quote_date, dte)
WHERE split = 'test' AND code = prediction

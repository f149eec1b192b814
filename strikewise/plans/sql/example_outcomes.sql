-- For every example: whether its prediction was right, and the win rate of the chosen bucket.
-- uses: build_features, score_stored_models, chosen_buckets
SELECT strategy, symbol, quote_date, dte, f.split, f.win_rate,
  (s.prediction = s.label)::INT AS correct, c.win_rate AS chosen_rate
FROM build_features f
LEFT JOIN score_stored_models s USING (strategy, symbol, quote_date, dte)
LEFT JOIN chosen_buckets c USING (strategy, symbol, quote_date, dte)

-- uses: strategies, example_outcomes, labelled_legs
WITH settlement AS (
  SELECT symbol, side, quote_date, dte, bool_and(settle_price IS NOT NULL) AS settled
  FROM labelled_legs
  GROUP BY ALL
)
SELECT strategy,
  avg(correct) FILTER (settled AND split = 'train') AS train_accuracy,
  avg(correct) FILTER (settled AND split = 'test') AS test_accuracy,
  avg(win_rate) FILTER (settled AND split = 'test') AS p_random,
  avg(chosen_rate) FILTER (settled) AS p_model,
  count(*) FILTER (settled AND split = 'test') AS test_slices,
  count(chosen_rate) FILTER (settled) AS chosen_slices,
  count(*) FILTER (NOT settled AND split = 'test') AS unsettled_slices
FROM strategies
LEFT JOIN example_outcomes USING (strategy)
LEFT JOIN settlement USING (symbol, side, quote_date, dte)
GROUP BY ALL

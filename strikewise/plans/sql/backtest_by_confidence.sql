-- uses: example_outcomes, score_stored_models
SELECT strategy, floor(round(greatest(p_itm, p_atm, p_otm) * 10, 8)) / 10 AS confidence,
  count(*) AS test_slices, count(chosen_rate) AS chosen_slices,
  avg(correct) AS test_accuracy, avg(win_rate) AS p_random, avg(chosen_rate) AS p_model
FROM example_outcomes JOIN score_stored_models USING (strategy, symbol, quote_date, dte, split)
WHERE split = 'test'
GROUP BY ALL

-- uses: strategies, example_outcomes
SELECT strategy,
  avg(correct) FILTER (split = 'train') AS train_accuracy,
  avg(correct) FILTER (split = 'test') AS test_accuracy,
  avg(win_rate) FILTER (split = 'test') AS p_random,
  avg(chosen_rate) AS p_model,
  count(*) FILTER (split = 'test') AS test_slices,
  count(chosen_rate) AS chosen_slices
FROM strategies LEFT JOIN example_outcomes USING (strategy)
GROUP BY ALL

-- uses: example_outcomes
WITH segmented AS (
  SELECT *,
    unnest(['symbol', 'month', 'tenor']) AS dimension,
    unnest([
      symbol,
      strftime(quote_date, '%Y-%m'),
      CASE WHEN dte < 90 THEN 'near' WHEN dte < 180 THEN 'middle' ELSE 'far' END
    ]) AS segment
  FROM example_outcomes
  WHERE split = 'test'
)
SELECT strategy, dimension, segment,
  count(*) AS test_slices, count(correct) AS scored_slices, count(chosen_rate) AS chosen_slices,
  avg(correct) AS test_accuracy, avg(win_rate) AS p_random, avg(chosen_rate) AS p_model
FROM segmented
GROUP BY ALL

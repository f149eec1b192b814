-- uses: strategies, slice_stats
SELECT strategy, count(legs) AS test_slices,
  avg(if(is_long, long_win_rate, short_win_rate)) AS p_random
FROM strategies
LEFT JOIN (SELECT * FROM slice_stats WHERE quote_date > DATE '2021-12-31') USING (side)
GROUP BY ALL

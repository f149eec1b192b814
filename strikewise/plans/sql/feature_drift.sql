-- uses: slice_features
WITH cells AS (
  SELECT side, split, unnest(inputs) AS x,
    unnest(['dte', 'iv_flag', 'avg_volume', 'avg_overall_volume', 'underlying_last',
            'unemployment_rate', 'gdp', 'm1', 'm2', 'fed_target_rate', 'ccpi', 'tb_yield_10y',
            'umich_inflation_expectation', 'itm_volume', 'atm_volume', 'otm_volume']) AS feature
  FROM slice_features
),
ranges AS (
  SELECT side, feature, min(x) AS train_min, max(x) AS train_max
  FROM cells
  WHERE split = 'train'
  GROUP BY ALL
)
SELECT side, feature,
  count(x) FILTER (split = 'train') AS train_values,
  count(x) FILTER (split = 'test') AS test_values,
  count(*) FILTER (x IS NULL) AS missing,
  avg(x) FILTER (split = 'train') AS train_mean,
  avg(x) FILTER (split = 'test') AS test_mean,
  train_min, train_max,
  count(*) FILTER (split = 'test' AND (x < train_min OR x > train_max)) AS test_outside
FROM cells LEFT JOIN ranges USING (side, feature)
GROUP BY ALL

-- What the stored forests predict for every complete slice, under both values of iv_flag.
-- uses: slice_features, strategies
WITH RECURSIVE cases AS (
  SELECT row_number() OVER (ORDER BY strategy, symbol, quote_date, dte, flag) AS case_no,
    strategy, symbol, quote_date, dte, flag AS iv_flag,
    [features[1], flag] || features[3:] AS features
  FROM (SELECT *, unnest([0, 1]) AS flag FROM slice_features WHERE features IS NOT NULL)
  JOIN strategies USING (side)
),
nodes AS (
  SELECT *,
    list_position(
      ['dte', 'iv_flag', 'avg_volume', 'avg_overall_volume', 'underlying_last',
       'unemployment_rate', 'gdp', 'm1', 'm2', 'fed_target_rate', 'ccpi', 'tb_yield_10y',
       'umich_inflation_expectation', 'itm_volume', 'atm_volume', 'otm_volume'],
      feature
    ) AS place
  FROM forest_nodes
),
walks AS (
  SELECT case_no, features, strategy, tree_no, node_no
  FROM cases JOIN nodes USING (strategy)
  WHERE node_no = 1
  UNION ALL
  SELECT case_no, features, strategy, tree_no, 2 * node_no + if(features[place] <= threshold, 0, 1)
  FROM walks JOIN nodes USING (strategy, tree_no, node_no)
  WHERE place IS NOT NULL AND NOT isnan(threshold)
),
tallies AS (
  SELECT case_no, count(*)::INT AS votes,
    avg(if(isfinite(leaf_itm), leaf_itm, 0)) AS p_itm,
    avg(if(isfinite(leaf_atm), leaf_atm, 0)) AS p_atm,
    avg(if(isfinite(leaf_otm), leaf_otm, 0)) AS p_otm
  FROM walks JOIN nodes USING (strategy, tree_no, node_no)
  WHERE feature IS NULL
  GROUP BY ALL
)
SELECT * EXCLUDE (case_no, features),
  CASE greatest(p_itm, p_atm, p_otm) WHEN p_itm THEN -1 WHEN p_atm THEN 0 ELSE 1 END AS prediction
FROM cases JOIN tallies USING (case_no)

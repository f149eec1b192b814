WITH latest AS (
  SELECT run_id, metric, if(isfinite(metric_value), metric_value, NULL) AS figure
  FROM run_metrics
  QUALIFY 1 = row_number() OVER (
    PARTITION BY run_id, metric ORDER BY logged_at DESC, figure DESC NULLS LAST
  )
),
per_strategy AS (
  SELECT *,
    unnest(['long_call', 'short_call', 'long_put', 'short_put']) AS strategy,
    unnest(['longcall', 'shortcall', 'longput', 'shortput']) AS suffix
  FROM latest
),
figures AS (
  SELECT run_id, strategy,
    max(figure) FILTER (metric = 'train_accuracy_' || suffix) AS train_accuracy,
    max(figure) FILTER (metric = 'test_accuracy_' || suffix) AS test_accuracy,
    max(figure) FILTER (metric = 'random_' || suffix) AS p_random,
    max(figure) FILTER (metric = 'probability_of_profit_' || suffix) AS p_model
  FROM per_strategy
  GROUP BY ALL
)
SELECT *,
  p_model / nullif(p_random, 0) * 100 - 100 AS lift_pct,
  test_accuracy / nullif(train_accuracy, 0) * 100 - 100 AS gap_pct
FROM figures

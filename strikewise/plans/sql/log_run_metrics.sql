-- uses: backtest_stored_models
SELECT (SELECT coalesce(max(run_id) + 1, 1) FROM run_metrics) AS run_id,
  unnest(['train_accuracy_', 'test_accuracy_', 'random_', 'probability_of_profit_'])
    || replace(strategy, '_', '') AS metric,
  unnest([train_accuracy, test_accuracy, p_random, p_model]) AS metric_value,
  (SELECT count(*) + 16 FROM run_metrics) AS log_rows
FROM backtest_stored_models

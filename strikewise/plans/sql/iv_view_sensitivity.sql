-- uses: stored_predictions
WITH pairs AS (
  SELECT strategy, low.prediction AS low_prediction, high.prediction AS high_prediction,
    count(*) AS slices
  FROM stored_predictions low JOIN stored_predictions high USING (strategy, symbol, quote_date, dte)
  WHERE low.iv_flag = 0 AND high.iv_flag = 1
  GROUP BY ALL
)
SELECT *, slices / sum(slices) OVER (PARTITION BY strategy) AS share
FROM pairs

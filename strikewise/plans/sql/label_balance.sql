-- uses: best_bucket, strategy_buckets
WITH contests AS (
  SELECT strategy, symbol, quote_date, dte, label, best.win_rate,
    count(*) AS buckets, count(*) FILTER (b.win_rate = best.win_rate) AS winners
  FROM best_bucket best JOIN strategy_buckets b USING (strategy, symbol, quote_date, dte)
  GROUP BY ALL
)
SELECT strategy, if(quote_date <= DATE '2021-12-31', 'train', 'test') AS split, label,
  count(*) AS slices,
  count(*) / sum(count(*)) OVER (PARTITION BY strategy, split) AS share,
  count(*) FILTER (winners > 1) AS tied,
  count(*) FILTER (buckets = 1) AS unopposed,
  count(*) FILTER (win_rate = 0) AS winless
FROM contests
GROUP BY strategy, split, label

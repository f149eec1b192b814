-- uses: score_stored_models, strategy_buckets
WITH RECURSIVE offers AS (
  SELECT strategy, symbol, quote_date, min(dte) AS dte, arg_min(prediction, dte) AS code
  FROM score_stored_models
  GROUP BY ALL
),
openings AS (
  SELECT strategy, symbol, 1 AS step, min(quote_date) AS quote_date FROM offers GROUP BY ALL
  UNION ALL
  SELECT strategy, symbol, step + 1, min(later.quote_date)
  FROM openings
  JOIN offers held USING (strategy, symbol, quote_date)
  JOIN offers later USING (strategy, symbol)
  WHERE later.quote_date - held.quote_date >= round(held.dte)
  GROUP BY ALL
)
SELECT strategy, symbol, step, quote_date, dte, code AS prediction, win_rate,
  avg(win_rate) OVER (PARTITION BY strategy, symbol ORDER BY step) AS running_win_rate
FROM openings
JOIN offers USING (strategy, symbol, quote_date)
LEFT JOIN strategy_buckets USING (strategy, symbol, quote_date, dte, code)

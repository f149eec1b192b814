-- uses: strategy_buckets
SELECT strategy, symbol, quote_date, dte, moneyness, code AS label, win_rate
FROM strategy_buckets
QUALIFY 1 = row_number() OVER (
  PARTITION BY strategy, symbol, quote_date, dte ORDER BY win_rate DESC, moneyness
)

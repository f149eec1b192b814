-- uses: chosen_buckets, strategy_buckets
SELECT strategy, f.moneyness, count(*) AS slices,
  count(*) FILTER (f.moneyness = c.moneyness) AS same_picks,
  avg(f.win_rate) AS p_fixed, avg(c.win_rate) AS p_model
FROM chosen_buckets c JOIN strategy_buckets f USING (strategy, symbol, quote_date, dte)
GROUP BY ALL

-- uses: recommend_from_stored_models, dated_requests, strategy_buckets, bull_spread_outcomes
WITH advice AS (
  SELECT a.*, symbol, volatility,
    trade AS strategy, coalesce(buy_moneyness, sell_moneyness) AS moneyness
  FROM recommend_from_stored_models a JOIN dated_requests USING (request_id)
  WHERE a.status = 'ok'
)
SELECT trade, volatility, if(quote_date <= DATE '2021-12-31', 'train', 'test') AS split,
  count(*) AS advised,
  count(coalesce(b.win_rate, s.win_rate)) AS tradable,
  avg(coalesce(b.win_rate, s.win_rate)) AS p_profit
FROM advice
LEFT JOIN strategy_buckets b USING (strategy, symbol, quote_date, dte, moneyness)
LEFT JOIN bull_spread_outcomes s USING (symbol, quote_date, dte, buy_moneyness, sell_moneyness)
GROUP BY ALL

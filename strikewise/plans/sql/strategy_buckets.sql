-- Each bucket's win rate for both strategies of its side.
-- uses: bucket_stats, strategies
SELECT strategy, symbol, quote_date, dte, moneyness, legs,
  CASE moneyness WHEN 'ITM' THEN -1 WHEN 'ATM' THEN 0 ELSE 1 END AS code,
  if(is_long, long_win_rate, short_win_rate) AS win_rate
FROM bucket_stats JOIN strategies USING (side)

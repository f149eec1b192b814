-- uses: dated_requests, nearest_dte, strategies, stored_predictions
WITH matches AS (
  SELECT *, if(volatility = 'High', 1, 0) AS iv_flag
  FROM dated_requests JOIN nearest_dte USING (request_id, symbol, quote_date)
),
coded AS (
  SELECT request_id, outlook,
    max(dte) FILTER (side = 'call') AS call_dte,
    max(dte) FILTER (side = 'put') AS put_dte,
    max(prediction) FILTER (strategy = 'long_call') AS long_call,
    max(prediction) FILTER (strategy = 'short_call') AS short_call,
    max(prediction) FILTER (strategy = 'long_put') AS long_put,
    max(prediction) FILTER (strategy = 'short_put') AS short_put
  FROM matches
  JOIN strategies USING (side)
  LEFT JOIN stored_predictions USING (strategy, symbol, quote_date, dte, iv_flag)
  GROUP BY ALL
),
planned AS (
  SELECT *,
    CASE WHEN outlook = 'Large positive' THEN 'long_call'
         WHEN outlook = 'Large negative' THEN 'long_put'
         WHEN outlook = 'Slight negative' THEN 'short_call'
         WHEN long_call < short_call THEN 'bull_spread'
         WHEN long_call >= short_call THEN 'short_put' END AS trade,
    if(trade LIKE '%put', put_dte, call_dte) AS dte,
    CASE WHEN trade IN ('long_call', 'bull_spread') THEN long_call
         WHEN trade = 'long_put' THEN long_put END AS buy,
    CASE WHEN trade IN ('short_call', 'bull_spread') THEN short_call
         WHEN trade = 'short_put' THEN short_put END AS sell,
    coalesce(buy, sell) IS NOT NULL AS ok,
    CASE WHEN ok THEN 'ok' WHEN dte IS NULL THEN 'no_slice' ELSE 'unscored' END AS status
  FROM coded
)
SELECT request_id, coalesce(p.status, r.status) AS status,
  if(ok, quote_date, NULL) AS quote_date,
  if(ok, dte, NULL) AS dte,
  if(ok, trade, NULL) AS trade,
  ['ITM', 'ATM', 'OTM'][buy + 2] AS buy_moneyness,
  ['ITM', 'ATM', 'OTM'][sell + 2] AS sell_moneyness,
  CASE trade
    WHEN 'long_call' THEN 'Buy ' || buy_moneyness || ' call options.'
    WHEN 'long_put' THEN 'Buy ' || buy_moneyness || ' put options.'
    WHEN 'short_call' THEN 'Sell ' || sell_moneyness || ' call options.'
    WHEN 'short_put' THEN 'Sell ' || sell_moneyness || ' put options.'
    ELSE 'Open a bull spread: buy ' || buy_moneyness || ' call options and sell '
      || sell_moneyness || ' call options.'
  END AS message
FROM dated_requests r LEFT JOIN planned p USING (request_id)

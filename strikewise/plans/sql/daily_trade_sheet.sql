-- uses: slice_features, strategies, stored_predictions
WITH matches AS (
  SELECT symbol, quote_date, calls.dte AS horizon_days, near.side, near.dte
  FROM slice_features calls JOIN slice_features near USING (symbol, quote_date)
  WHERE calls.side = 'call'
  QUALIFY 1 = row_number() OVER (
    PARTITION BY symbol, quote_date, calls.dte, near.side
    ORDER BY abs(near.dte - calls.dte), near.dte
  )
),
cases AS (
  SELECT *,
    unnest(['Large positive', 'Slight positive', 'Slight negative', 'Large negative']) AS outlook
  FROM (SELECT *, unnest(['High', 'Low']) AS volatility, unnest([1, 0]) AS iv_flag FROM matches)
),
coded AS (
  SELECT symbol, quote_date, horizon_days, volatility, outlook,
    max(dte) FILTER (side = 'call') AS call_dte,
    max(dte) FILTER (side = 'put') AS put_dte,
    max(prediction) FILTER (strategy = 'long_call') AS long_call,
    max(prediction) FILTER (strategy = 'short_call') AS short_call,
    max(prediction) FILTER (strategy = 'long_put') AS long_put,
    max(prediction) FILTER (strategy = 'short_put') AS short_put
  FROM cases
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
SELECT symbol, quote_date, horizon_days, outlook, volatility, status,
  if(ok, dte, NULL) AS dte,
  if(ok, trade, NULL) AS trade,
  ['ITM', 'ATM', 'OTM'][buy + 2] AS buy_moneyness,
  ['ITM', 'ATM', 'OTM'][sell + 2] AS sell_moneyness
FROM planned

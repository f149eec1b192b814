-- The rows in which the trade sheets before and after the deliveries differ.
-- uses: no_deliveries
WITH e AS (WITH vendor_files AS (FROM no_deliveries) FROM {trade_sheet_after_deliveries}),
  l AS {trade_sheet_after_deliveries}
SELECT symbol, quote_date, horizon_days, outlook, volatility,
  CASE WHEN e.status IS NULL THEN 'insert' WHEN l.status IS NULL THEN 'delete' ELSE 'update' END
    AS change,
  l.status, l.dte, l.trade, l.buy_moneyness, l.sell_moneyness
FROM l FULL JOIN e USING (symbol, quote_date, horizon_days, outlook, volatility)
WHERE (e.status, e.dte, e.trade, e.buy_moneyness, e.sell_moneyness) IS DISTINCT FROM
  (l.status, l.dte, l.trade, l.buy_moneyness, l.sell_moneyness)

-- uses: no_deliveries
WITH e AS (WITH vendor_files AS (FROM no_deliveries) FROM {advice_after_deliveries}),
  l AS {advice_after_deliveries}
SELECT l.*, e.status AS previous_status, e.quote_date AS previous_quote_date,
  e.dte AS previous_dte, e.trade AS previous_trade,
  e.buy_moneyness AS previous_buy_moneyness, e.sell_moneyness AS previous_sell_moneyness,
  (e.status, e.quote_date, e.dte, e.trade, e.buy_moneyness, e.sell_moneyness) IS DISTINCT FROM
    (l.status, l.quote_date, l.dte, l.trade, l.buy_moneyness, l.sell_moneyness) AS changed
FROM l JOIN e USING (request_id)

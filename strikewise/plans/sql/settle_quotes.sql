-- uses: clean_quotes, daily_underlying, daily_closes
SELECT q.quote_id, q.symbol, q.expire_date,
  coalesce(d.price, c.close_price) AS settle_price,
  CASE WHEN d.price IS NOT NULL THEN 'chain'
       WHEN c.close_price IS NOT NULL THEN 'close'
       ELSE 'none' END AS settle_source
FROM clean_quotes q
LEFT JOIN daily_underlying d ON d.symbol = q.symbol AND d.quote_date = q.expire_date
LEFT JOIN daily_closes c ON c.symbol = q.symbol AND c.price_date = q.expire_date

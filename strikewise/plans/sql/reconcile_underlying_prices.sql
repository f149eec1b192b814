-- uses: daily_underlying, daily_closes
SELECT symbol, price_date, chain_price, close_price,
  CASE WHEN close_price IS NULL THEN 'chain_only'
       WHEN chain_price IS NULL THEN 'close_only'
       WHEN abs(chain_price - close_price) - 0.005 * abs(close_price) > 1e-7 THEN 'mismatch'
       ELSE 'match' END AS status
FROM (SELECT symbol, quote_date AS price_date, price AS chain_price FROM daily_underlying)
FULL JOIN daily_closes USING (symbol, price_date)
WHERE chain_price IS NOT NULL OR close_price IS NOT NULL

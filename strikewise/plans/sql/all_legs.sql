-- The call and the put of every quote, traded or not.
-- uses: clean_quotes
SELECT quote_id, 'call' AS side, symbol, quote_date, expire_date, dte, underlying_last, strike,
  c_last AS premium, c_iv AS iv, c_volume AS volume, overall_volume
FROM clean_quotes
UNION ALL
SELECT quote_id, 'put', symbol, quote_date, expire_date, dte, underlying_last, strike,
  p_last, p_iv, p_volume, overall_volume
FROM clean_quotes

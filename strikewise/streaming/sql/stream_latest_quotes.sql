-- uses: typed_chain
SELECT symbol, expire_date, strike, quote_id, quote_date, dte, underlying_last,
  c_last, c_iv, c_volume, p_last, p_iv, p_volume, count(*) OVER same_contract AS versions
FROM typed_chain
WHERE quote_date IS NOT NULL AND expire_date IS NOT NULL AND strike IS NOT NULL
WINDOW same_contract AS (PARTITION BY symbol, expire_date, strike)
QUALIFY row_number() OVER (same_contract ORDER BY quote_date DESC, quote_id DESC) = 1

-- uses: typed_chain, read_chain_files
WITH versions AS (
  SELECT * FROM typed_chain
  UNION ALL BY NAME
  SELECT d.*, received_at FROM read_chain_files d JOIN vendor_files USING (file_id)
)
SELECT symbol, quote_date, expire_date, strike, dte, underlying_last,
  c_last, c_iv, c_volume, p_last, p_iv, p_volume,
  CASE WHEN file_id IS NULL THEN 'kept'
       WHEN count(quote_id) OVER same_quote > 0 THEN 'updated'
       ELSE 'inserted' END AS action
FROM versions
WHERE quote_date IS NOT NULL AND expire_date IS NOT NULL AND strike IS NOT NULL
WINDOW same_quote AS (PARTITION BY symbol, quote_date, expire_date, strike)
QUALIFY 1 = row_number() OVER (
  same_quote ORDER BY received_at DESC NULLS LAST, file_id DESC, line_no DESC, quote_id DESC
)

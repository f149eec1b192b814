-- The merged chain in the layout of the raw one, numbered by expiry and strike.
-- uses: merge_chain_deliveries
SELECT row_number() OVER (ORDER BY expire_date, strike) AS quote_id, symbol,
  dte, underlying_last, strike, COLUMNS('_date$|^[cp]_')::VARCHAR
FROM merge_chain_deliveries

-- Each slice's 16 features: by name, and as a list if none is missing.
-- uses: binarize_iv_share, slice_volumes, fill_slice_context
SELECT *,
  [dte, iv_flag, avg_volume, avg_overall_volume, underlying_last,
   unemployment_rate, gdp, m1, m2, fed_target_rate, ccpi, tb_yield_10y, umich_inflation_expectation,
   itm_volume, atm_volume, otm_volume]::DOUBLE[] AS inputs,
  if(list_count(inputs) = 16, inputs, NULL) AS features
FROM binarize_iv_share
JOIN slice_volumes USING (symbol, side, quote_date, dte)
JOIN fill_slice_context USING (symbol, side, quote_date, dte)

-- Every example with its prediction, rebuilt from the three merged tables.
-- uses: merged_chain_lines, merge_price_deliveries, merge_macro_deliveries
WITH option_chain AS (FROM merged_chain_lines),
  underlying_prices AS (SELECT * EXCLUDE action FROM merge_price_deliveries),
  macro_daily AS (SELECT * EXCLUDE action FROM merge_macro_deliveries)
SELECT f.*, prediction
FROM {build_features} f
LEFT JOIN {score_stored_models} USING (strategy, symbol, quote_date, dte)

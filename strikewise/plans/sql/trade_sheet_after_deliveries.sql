-- The whole trade sheet, rebuilt from the merged tables.
-- uses: merged_chain_lines, merge_macro_deliveries
WITH option_chain AS (FROM merged_chain_lines),
  macro_daily AS (SELECT * EXCLUDE action FROM merge_macro_deliveries)
SELECT * FROM {daily_trade_sheet}

-- Every request's answer from the merged tables. Any later day may be asked about.
-- uses: merged_chain_lines, merge_price_deliveries, merge_macro_deliveries
WITH option_chain AS (FROM merged_chain_lines),
  underlying_prices AS (SELECT * EXCLUDE action FROM merge_price_deliveries),
  macro_daily AS (SELECT * EXCLUDE action FROM merge_macro_deliveries),
  request_window AS (SELECT DATE '2020-01-02' AS first_day, DATE 'infinity' AS last_day)
SELECT * FROM {recommend_from_stored_models given request_window}

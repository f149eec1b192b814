-- uses: no_deliveries
WITH earlier AS (WITH vendor_files AS (FROM no_deliveries) FROM {examples_after_deliveries}),
  later AS {examples_after_deliveries}
SELECT strategy, symbol, quote_date, dte,
  CASE WHEN later.label IS NULL THEN 'old' WHEN earlier.label IS NULL THEN 'new' ELSE 'both' END
    AS presence,
  later.* EXCLUDE (strategy, symbol, quote_date, dte),
  earlier.label AS previous_label, earlier.prediction AS previous_prediction
FROM later FULL JOIN earlier USING (strategy, symbol, quote_date, dte)

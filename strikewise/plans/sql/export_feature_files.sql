-- uses: build_features, strategies
SELECT side || '_' || split AS dataset, symbol, side,
  row_number() OVER (PARTITION BY symbol, side ORDER BY quote_date, dte) - 1 AS row_id,
  f.* EXCLUDE (strategy, symbol, split)
FROM build_features f JOIN strategies USING (strategy)
WHERE is_long

-- uses: slice_features, slice_stats, strategies, best_bucket
SELECT strategy, symbol, quote_date, dte, split,
  if(is_long, long_win_rate, short_win_rate) AS win_rate,
  iv_flag, f.avg_volume, f.avg_overall_volume, underlying_last,
  unemployment_rate, gdp, m1, m2, fed_target_rate, ccpi, tb_yield_10y, umich_inflation_expectation,
  label, itm_volume, atm_volume, otm_volume
FROM slice_features f
JOIN slice_stats USING (symbol, side, quote_date, dte)
JOIN strategies USING (side)
JOIN best_bucket USING (strategy, symbol, quote_date, dte)

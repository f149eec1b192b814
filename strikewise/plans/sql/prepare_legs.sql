-- uses: labelled_legs, flag_high_iv, daily_indicators
SELECT quote_id, side, l.symbol, quote_date, dte, strike, underlying_last, premium, l.iv, iv_high,
  volume, overall_volume, moneyness, settle_price, long_win, short_win,
  unemployment_rate, gdp, m1, m2, fed_target_rate, ccpi, tb_yield_10y, umich_inflation_expectation
FROM labelled_legs l
JOIN flag_high_iv USING (quote_id, side)
LEFT JOIN daily_indicators USING (quote_date)

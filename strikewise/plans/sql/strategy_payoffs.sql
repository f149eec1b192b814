-- What each traded leg paid to both strategies of its side.
-- uses: labelled_legs, flag_high_iv, strategies
SELECT strategy, moneyness, if(iv_high = 1, 'High', 'Low') AS volatility,
  if(is_long, pnl, 0 - pnl) AS payoff
FROM labelled_legs JOIN flag_high_iv USING (quote_id, side) JOIN strategies USING (side)

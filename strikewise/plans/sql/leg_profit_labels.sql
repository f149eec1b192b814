-- uses: all_legs, settle_quotes
WITH profits AS (
  SELECT quote_id, side, strike, premium, settle_price,
    CASE WHEN settle_price IS NULL OR strike IS NULL THEN NULL
         WHEN side = 'call' THEN greatest(settle_price - strike, 0) - premium
         ELSE greatest(strike - settle_price, 0) - premium END AS profit
  FROM all_legs JOIN settle_quotes USING (quote_id)
)
SELECT * EXCLUDE profit,
  if(abs(profit) < 1e-7, 0, profit) AS pnl,
  if(pnl > 0, 1, 0) AS long_win,
  if(pnl < 0, 1, 0) AS short_win
FROM profits

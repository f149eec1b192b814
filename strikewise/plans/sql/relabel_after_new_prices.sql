-- uses: labelled_legs, merge_price_deliveries, strategies, best_bucket
WITH resettled AS (
  SELECT l.*,
    if(settle_source = 'chain', settle_price, p.close_price) - strike AS rise,
    if(rise IS NULL, NULL, greatest(if(side = 'call', rise, -rise), 0) - premium) AS profit
  FROM labelled_legs l
  LEFT JOIN merge_price_deliveries p ON p.symbol = l.symbol AND p.price_date = l.expire_date
),
rates AS (
  SELECT strategy, symbol, quote_date, dte, moneyness, bucket_code AS label,
    avg(if(if(is_long, profit, -profit) >= 1e-7, 1, 0)) AS win_rate
  FROM resettled JOIN strategies USING (side)
  GROUP BY ALL
)
SELECT strategy, symbol, quote_date, dte,
  was.label AS old_label, now.label AS new_label,
  was.win_rate AS old_win_rate, now.win_rate AS new_win_rate,
  was.label <> now.label OR was.win_rate <> now.win_rate AS changed
FROM best_bucket was JOIN rates now USING (strategy, symbol, quote_date, dte)
QUALIFY 1 = row_number() OVER (
  PARTITION BY strategy, symbol, quote_date, dte ORDER BY now.win_rate DESC, now.moneyness
)

-- uses: traded_legs, flag_high_iv
WITH shares AS (
  SELECT symbol, side, quote_date, dte,
    if(quote_date <= DATE '2021-12-31', 'train', 'test') AS split, avg(iv_high) AS iv_share
  FROM traded_legs JOIN flag_high_iv USING (quote_id, side, symbol)
  WHERE quote_date IS NOT NULL
  GROUP BY ALL
)
SELECT *,
  avg(iv_share) FILTER (split = 'train') OVER (PARTITION BY symbol, side) AS threshold,
  if(iv_share - threshold > 1e-9, 1, 0) AS iv_flag
FROM shares

-- uses: all_legs
SELECT quote_id, side, symbol, iv,
  avg(iv) OVER (PARTITION BY symbol, side) AS mean_iv,
  if(iv - mean_iv > 1e-9, 1, 0) AS iv_high
FROM all_legs

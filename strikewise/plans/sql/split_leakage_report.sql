-- uses: all_legs, traded_legs
WITH means AS (
  SELECT symbol, side, avg(iv) AS mean_iv,
    avg(iv) FILTER (quote_date <= DATE '2021-12-31') AS train_mean_iv
  FROM all_legs
  GROUP BY ALL
)
SELECT symbol, side, count(*) AS train_legs,
  count(DISTINCT (quote_date, dte)) AS train_slices,
  count(DISTINCT (quote_date, dte)) FILTER (expire_date > DATE '2021-12-31') AS leaking_slices,
  mean_iv, train_mean_iv,
  count(*) FILTER ((iv - mean_iv > 1e-9) <> (iv - train_mean_iv > 1e-9)) AS flipped_legs
FROM traded_legs JOIN means USING (symbol, side)
WHERE quote_date <= DATE '2021-12-31'
GROUP BY ALL

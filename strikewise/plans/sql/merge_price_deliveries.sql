-- uses: daily_closes, read_price_files
WITH delivered AS (
  SELECT d.symbol, price_date, close_price
  FROM read_price_files d JOIN vendor_files USING (file_id)
  WHERE price_date IS NOT NULL AND close_price IS NOT NULL
  QUALIFY 1 = row_number() OVER (
    PARTITION BY d.symbol, price_date ORDER BY received_at DESC, file_id DESC, line_no DESC
  )
)
SELECT symbol, price_date, coalesce(d.close_price, s.close_price) AS close_price,
  CASE WHEN d.symbol IS NULL THEN 'kept'
       WHEN s.symbol IS NULL THEN 'inserted'
       ELSE 'updated' END AS action
FROM daily_closes s FULL JOIN delivered d USING (symbol, price_date)

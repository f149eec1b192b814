-- uses: clean_quotes
WITH offered AS (
  SELECT 'prices' AS source, symbol, price_date AS lookup_date, count(*) AS copies
  FROM underlying_prices GROUP BY ALL
  UNION ALL
  SELECT 'macro', '', macro_date, count(*) FROM macro_daily GROUP BY ALL
),
wanted AS (
  SELECT 'prices' AS source, symbol, expire_date AS lookup_date, count(*) AS quotes
  FROM clean_quotes GROUP BY ALL
  UNION ALL
  SELECT 'macro', '', quote_date, count(*) FROM clean_quotes GROUP BY ALL
)
SELECT source, symbol, lookup_date, if(o.copies > 1, 'repeated', 'absent') AS problem,
  coalesce(o.copies, 0) AS copies, coalesce(w.quotes, 0) AS quotes
FROM offered o FULL JOIN wanted w USING (source, symbol, lookup_date)
WHERE lookup_date IS NOT NULL AND o.copies IS DISTINCT FROM 1

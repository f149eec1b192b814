-- uses: traded_legs
SELECT symbol, quote_date,
  count(DISTINCT dte) FILTER (side = 'call') AS call_slices,
  count(DISTINCT dte) FILTER (side = 'put') AS put_slices
FROM traded_legs
WHERE quote_date IS NOT NULL
GROUP BY ALL
HAVING call_slices > 0

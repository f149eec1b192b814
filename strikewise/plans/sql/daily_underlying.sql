-- uses: clean_quotes
SELECT symbol, quote_date, avg(underlying_last) AS price, count(*) AS quotes
FROM clean_quotes
WHERE quote_date IS NOT NULL
GROUP BY ALL

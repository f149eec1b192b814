-- uses: all_legs
SELECT quote_id, side, symbol, iv, median_iv, if(iv > median_iv, 1, 0) AS iv_high
FROM all_legs
JOIN (SELECT symbol, side, median(iv) AS median_iv FROM all_legs GROUP BY ALL) USING (symbol, side)

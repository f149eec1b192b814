-- uses: dated_requests, traded_legs
SELECT request_id, side, symbol, quote_date, dte, abs(dte - horizon_days) AS distance
FROM dated_requests
JOIN (SELECT DISTINCT symbol, side, quote_date, dte FROM traded_legs) USING (symbol, quote_date)
QUALIFY row_number() OVER (PARTITION BY request_id, side ORDER BY distance, dte) = 1

-- uses: dated_requests
SELECT request_id, status, quote_date, (quote_date - request_date)::INT AS wait_days
FROM dated_requests

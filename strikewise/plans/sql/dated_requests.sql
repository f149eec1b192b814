-- Each request once, with the first quote date on or after its own.
-- uses: validate_requests, quote_calendar
WITH dated AS (
  SELECT r.*, status, min(quote_date) AS quote_date
  FROM requests r
  JOIN validate_requests USING (request_id)
  LEFT JOIN quote_calendar c
    ON c.symbol = if(status = 'ok', r.symbol, NULL) AND quote_date >= request_date
  GROUP BY ALL
)
SELECT * REPLACE (if(status = 'ok' AND quote_date IS NULL, 'no_quote_date', status) AS status)
FROM dated

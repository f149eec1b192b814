-- uses: request_window
WITH checked AS (
  SELECT DISTINCT request_id,
    CASE WHEN symbol IS NULL THEN 'symbol'
         WHEN (request_date BETWEEN first_day AND last_day) IS NOT TRUE THEN 'request_date'
         WHEN (outlook IN ('Large positive', 'Slight positive',
                           'Slight negative', 'Large negative')) IS NOT TRUE THEN 'outlook'
         WHEN (volatility IN ('High', 'Low')) IS NOT TRUE THEN 'volatility'
         WHEN (isfinite(horizon_days) AND horizon_days <> 0) IS NOT TRUE THEN 'horizon_days'
    END AS reason
  FROM requests, request_window
)
SELECT request_id, if(reason IS NULL, 'ok', 'invalid') AS status, reason
FROM checked

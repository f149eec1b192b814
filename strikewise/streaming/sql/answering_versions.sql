-- The version that answers each live request, and whether it refuses it or has a day for it.
-- uses: traded_legs
WITH starts AS (
  SELECT TIMESTAMP '2022-01-01' AS start
  UNION
  SELECT date_trunc('quarter', loaded_at) + INTERVAL 3 MONTH
  FROM option_chain
  WHERE loaded_at >= '2022-01-01'
), versions AS (
  SELECT (row_number() OVER (ORDER BY start))::INT AS version, start FROM starts
), last_days AS (
  SELECT version, l.symbol, max(l.quote_date) AS last_day
  FROM traded_legs l JOIN option_chain c USING (quote_id) JOIN versions ON c.loaded_at < start
  WHERE side = 'call'
  GROUP BY ALL
), checked AS (
  WITH requests AS (FROM live_requests) FROM {validate_requests}
), routed AS (
  SELECT request_id, symbol, request_date, status, coalesce(max(version), 1) AS own
  FROM live_requests JOIN checked USING (request_id) LEFT JOIN versions ON start <= submitted_at
  GROUP BY ALL
), covered AS (
  SELECT request_id, status, own, min(version) AS covering
  FROM routed r
  LEFT JOIN last_days d ON d.symbol = r.symbol AND version >= own AND last_day >= request_date
  GROUP BY ALL
)
SELECT request_id,
  CASE WHEN status = 'invalid' THEN 'invalid' WHEN covering IS NULL THEN 'no_quote_date' END
    AS refusal,
  if(status = 'invalid', own, coalesce(covering, (SELECT max(version) FROM versions)))
    AS model_version
FROM covered

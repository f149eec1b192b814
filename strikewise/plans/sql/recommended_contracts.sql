-- uses: recommend_from_stored_models, dated_requests, traded_legs
WITH actions AS (
  SELECT request_id, symbol, a.quote_date, dte, if(trade LIKE '%put', 'put', 'call') AS side,
    unnest(['buy', 'sell']) AS action, unnest([buy_moneyness, sell_moneyness]) AS moneyness
  FROM recommend_from_stored_models a JOIN dated_requests USING (request_id)
),
latest AS (
  SELECT *
  FROM traded_legs
  WHERE strike IS NOT NULL AND expire_date IS NOT NULL
  QUALIFY quote_id = max(quote_id) OVER (
    PARTITION BY symbol, side, quote_date, dte, moneyness, expire_date, strike
  )
)
SELECT request_id, action,
  row_number() OVER (PARTITION BY request_id, action ORDER BY volume DESC, strike, expire_date)::INT
    AS place,
  side, expire_date, strike, premium, volume
FROM actions JOIN latest USING (symbol, side, quote_date, dte, moneyness)
QUALIFY place <= 5

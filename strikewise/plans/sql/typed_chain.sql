-- Every line of the raw chain, with its text read as dates and numbers.
WITH parsed AS (
  SELECT *,
    [CASE WHEN regexp_full_match(text, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *') AND trim(text) >= '0001'
      THEN TRY_CAST(trim(text) AS DATE) END
     FOR text IN [quote_date, expire_date]] AS dates,
    [CASE WHEN regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
           AND isfinite(TRY_CAST(trim(text) AS DOUBLE))
      THEN TRY_CAST(trim(text) AS DOUBLE) END
     FOR text IN [c_last, c_iv, c_volume, p_last, p_iv, p_volume]] AS numbers
  FROM option_chain
)
SELECT quote_id, symbol, dates[1] AS quote_date, dates[2] AS expire_date,
  if(isfinite(dte), dte, NULL) AS dte,
  if(isfinite(underlying_last), underlying_last, NULL) AS underlying_last,
  if(isfinite(strike), strike, NULL) AS strike,
  numbers[1] AS c_last, numbers[2] AS c_iv, numbers[3] AS c_volume,
  numbers[4] AS p_last, numbers[5] AS p_iv, numbers[6] AS p_volume
FROM parsed

-- uses: all_legs
SELECT *,
  CASE WHEN strike < 0.94::DOUBLE * underlying_last THEN if(side = 'call', 'ITM', 'OTM')
       WHEN strike > 1.06::DOUBLE * underlying_last THEN if(side = 'call', 'OTM', 'ITM')
       ELSE 'ATM' END AS moneyness,
  CASE moneyness WHEN 'ITM' THEN -1 WHEN 'ATM' THEN 0 ELSE 1 END AS bucket_code
FROM all_legs
WHERE volume <> 0

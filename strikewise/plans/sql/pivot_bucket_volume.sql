-- uses: traded_legs
WITH buckets AS (
  SELECT symbol, side, quote_date, dte, moneyness, avg(volume) AS volume
  FROM traded_legs
  WHERE quote_date IS NOT NULL
  GROUP BY ALL
)
SELECT symbol, side, quote_date, dte,
  max(if(moneyness = 'ITM', volume, 0)) AS itm_volume,
  max(if(moneyness = 'ATM', volume, 0)) AS atm_volume,
  max(if(moneyness = 'OTM', volume, 0)) AS otm_volume
FROM buckets
GROUP BY ALL

-- Each slice's size and five volume features.
-- uses: traded_legs, pivot_bucket_volume
SELECT symbol, side, quote_date, dte, count(*) AS legs,
  avg(volume) AS avg_volume, avg(overall_volume) AS avg_overall_volume,
  itm_volume, atm_volume, otm_volume
FROM traded_legs JOIN pivot_bucket_volume USING (symbol, side, quote_date, dte)
GROUP BY ALL

-- uses: labelled_legs
SELECT symbol, side, quote_date, dte, moneyness, count(*) AS legs,
  count(*) FILTER (settle_price IS NULL) AS open_legs,
  avg(long_win) AS long_win_rate, avg(short_win) AS short_win_rate
FROM labelled_legs
WHERE quote_date IS NOT NULL
GROUP BY ALL

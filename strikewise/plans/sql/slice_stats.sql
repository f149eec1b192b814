-- uses: labelled_legs, flag_high_iv
SELECT symbol, side, quote_date, dte, count(*) AS legs,
  avg(long_win) AS long_win_rate, avg(short_win) AS short_win_rate, avg(iv_high) AS iv_share,
  avg(volume) AS avg_volume, avg(overall_volume) AS avg_overall_volume
FROM labelled_legs JOIN flag_high_iv USING (quote_id, side, symbol)
WHERE quote_date IS NOT NULL
GROUP BY ALL

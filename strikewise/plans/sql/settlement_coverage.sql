-- uses: labelled_legs
SELECT symbol, side, date_trunc('month', quote_date)::DATE AS quote_month, count(*) AS legs,
  count(*) FILTER (settle_source = 'chain') AS from_chain,
  count(*) FILTER (settle_source = 'close') AS from_close,
  count(*) FILTER (settle_source = 'none') AS unsettled,
  count(*) FILTER (settle_price IS NOT NULL AND pnl IS NULL) AS unpriced,
  count(*) FILTER (pnl = 0) AS break_even,
  count(*) FILTER (pnl > 0) AS long_wins,
  count(*) FILTER (pnl < 0) AS short_wins
FROM labelled_legs
WHERE quote_date IS NOT NULL
GROUP BY ALL

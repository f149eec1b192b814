-- uses: clean_quotes
SELECT r.symbol, loaded_at::DATE AS load_date, count(*) AS received,
  count(*) FILTER (q.quote_id IS NULL) AS filtered,
  count(q.quote_id) FILTER (q.quote_date IS NULL) AS quarantined,
  count(q.quote_date) AS stored,
  count(*) FILTER (loaded_at::DATE > q.quote_date) AS late,
  coalesce(sum(overall_volume) FILTER (q.quote_date IS NOT NULL), 0) AS overall_volume
FROM option_chain r LEFT JOIN clean_quotes q USING (quote_id)
GROUP BY ALL

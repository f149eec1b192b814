-- uses: daily_indicators, read_macro_files
WITH candidates AS (
  SELECT quote_date AS macro_date, * EXCLUDE quote_date, false AS is_delivered FROM daily_indicators
  UNION ALL BY NAME
  SELECT d.*, received_at, true AS is_delivered
  FROM read_macro_files d JOIN vendor_files USING (file_id)
  WHERE macro_date IS NOT NULL AND coalesce(unemployment_rate, gdp, m1, m2, fed_target_rate, ccpi,
    tb_yield_10y, umich_inflation_expectation) IS NOT NULL
), ranked AS (
  SELECT * EXCLUDE (received_at, file_id, line_no),
    row_number() OVER (ORDER BY is_delivered, received_at, file_id, line_no) AS recency
  FROM candidates
)
SELECT macro_date, arg_max(COLUMNS(* EXCLUDE (macro_date, is_delivered, recency)), recency),
  CASE WHEN NOT bool_or(is_delivered) THEN 'kept'
       WHEN bool_and(is_delivered) THEN 'inserted'
       ELSE 'updated' END AS action
FROM ranked
GROUP BY macro_date

-- uses: merge_macro_deliveries
WITH calendar AS (
  SELECT min(macro_date) + unnest(range(max(macro_date) - min(macro_date) + 1))::INT AS macro_date
  FROM merge_macro_deliveries
), filled AS (
  SELECT macro_date, last_value(COLUMNS(* EXCLUDE (macro_date, action)) IGNORE NULLS) OVER so_far
  FROM calendar LEFT JOIN merge_macro_deliveries USING (macro_date)
  WINDOW so_far AS (ORDER BY macro_date)
), cells AS (
  UNPIVOT merge_macro_deliveries ON COLUMNS(* EXCLUDE (macro_date, action))
), ages AS (
  SELECT wanted.macro_date, wanted.macro_date - cells.macro_date AS age
  FROM (SELECT * FROM calendar, (SELECT DISTINCT name FROM cells)) wanted
  ASOF JOIN cells ON wanted.name = cells.name AND wanted.macro_date >= cells.macro_date
)
SELECT filled.*, (count(*) FILTER (age > 0))::INT AS carried_values,
  coalesce(max(age), 0)::INT AS stalest_days
FROM filled LEFT JOIN ages USING (macro_date)
GROUP BY ALL

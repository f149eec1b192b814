-- uses: traded_legs, daily_indicators
WITH priced AS (
  SELECT symbol, side, quote_date, dte,
    first(underlying_last ORDER BY quote_id) FILTER (underlying_last IS NOT NULL) AS underlying_last
  FROM traded_legs
  WHERE quote_date IS NOT NULL
  GROUP BY ALL
),
with_gaps AS (SELECT * FROM priced LEFT JOIN daily_indicators USING (quote_date)),
filled AS (
  SELECT symbol, side, quote_date, dte,
    last_value(COLUMNS(* EXCLUDE (symbol, side, quote_date, dte)) IGNORE NULLS) OVER history,
    list_count([*COLUMNS(* EXCLUDE (symbol, side, quote_date, dte))]) AS known
  FROM with_gaps
  WINDOW history AS (PARTITION BY symbol, side ORDER BY quote_date, dte)
)
SELECT * EXCLUDE known,
  (list_count([*COLUMNS(* EXCLUDE (symbol, side, quote_date, dte, known))]) - known)::INT
    AS filled_values
FROM filled

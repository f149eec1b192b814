-- The indicators, once per day.
SELECT DISTINCT macro_date AS quote_date,
  if(isfinite(COLUMNS(* EXCLUDE macro_date)), COLUMNS(* EXCLUDE macro_date), NULL)
FROM macro_daily

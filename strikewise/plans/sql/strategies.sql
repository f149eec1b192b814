-- The four strategies.
SELECT *
FROM (VALUES
  ('long_call', 'call', true),
  ('short_call', 'call', false),
  ('long_put', 'put', true),
  ('short_put', 'put', false)
) AS strategies(strategy, side, is_long)

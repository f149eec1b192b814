-- A store that equals its rebuild has all examples of every underlying, and no fault.
-- uses: examples_after_deliveries
SELECT symbol, count(*) AS examples,
  0::BIGINT AS missing, 0::BIGINT AS differing, 0::BIGINT AS surplus,
  NULL::DATE AS first_faulty_day
FROM examples_after_deliveries
GROUP BY symbol

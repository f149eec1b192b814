-- The days that a request may ask about.
SELECT DATE '2020-01-02' AS first_day, DATE '2022-12-30' AS last_day

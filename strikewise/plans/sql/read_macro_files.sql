-- uses: vendor_lines
SELECT file_id, line_no,
  dates[list_position(header, 'Date')] AS macro_date,
  numbers[list_position(header, 'Unemployment_rate')] AS unemployment_rate,
  numbers[list_position(header, 'GDP')] AS gdp,
  numbers[list_position(header, 'M1')] AS m1,
  numbers[list_position(header, 'M2')] AS m2,
  numbers[list_position(header, 'Fed_target_rate')] AS fed_target_rate,
  numbers[list_position(header, 'CCPI')] AS ccpi,
  numbers[list_position(header, '10y_tb_yield')] AS tb_yield_10y,
  numbers[list_position(header, 'Umich_inflation_expectation')] AS umich_inflation_expectation
FROM vendor_lines
WHERE feed = 'macro' AND is_good

-- uses: vendor_lines
SELECT file_id, line_no, symbol,
  dates[list_position(header, 'Date')] AS price_date,
  numbers[list_position(header, 'Close')] AS close_price
FROM vendor_lines
WHERE feed = 'prices' AND is_good

-- uses: vendor_lines
SELECT file_id, line_no, symbol,
  dates[list_position(header, 'QUOTE_DATE')] AS quote_date,
  dates[list_position(header, 'EXPIRE_DATE')] AS expire_date,
  numbers[list_position(header, 'DTE')] AS dte,
  numbers[list_position(header, 'UNDERLYING_LAST')] AS underlying_last,
  numbers[list_position(header, 'STRIKE')] AS strike,
  numbers[list_position(header, 'C_LAST')] AS c_last,
  numbers[list_position(header, 'C_IV')] AS c_iv,
  numbers[list_position(header, 'C_VOLUME')] AS c_volume,
  numbers[list_position(header, 'P_LAST')] AS p_last,
  numbers[list_position(header, 'P_IV')] AS p_iv,
  numbers[list_position(header, 'P_VOLUME')] AS p_volume
FROM vendor_lines
WHERE feed = 'chain' AND is_good

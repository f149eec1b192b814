-- Each delivered file's lines, header names and status.
WITH opened AS (
  SELECT *,
    regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n') AS lines,
    [trim(name, ' []') FOR name IN string_split(lines[1], ',')] AS header,
    CASE feed
      WHEN 'chain' THEN ['QUOTE_DATE', 'EXPIRE_DATE', 'DTE', 'UNDERLYING_LAST', 'STRIKE',
                         'C_LAST', 'C_IV', 'C_VOLUME', 'P_LAST', 'P_IV', 'P_VOLUME']
      WHEN 'prices' THEN ['Date', 'Close']
      WHEN 'macro' THEN ['Date', 'Unemployment_rate', 'GDP', 'M1', 'M2', 'Fed_target_rate', 'CCPI',
                         '10y_tb_yield', 'Umich_inflation_expectation']
    END AS required
  FROM vendor_files
)
SELECT file_id, feed, symbol, lines, header,
  CASE WHEN required IS NULL THEN 'unknown_feed'
       WHEN feed <> 'macro' AND symbol IS NULL THEN 'no_symbol'
       WHEN coalesce(csv_text, '') = '' THEN 'empty'
       WHEN NOT list_has_all(header, required) THEN 'missing_columns'
       ELSE 'ok' END AS status
FROM opened

-- The data lines of usable files, with every field read both as a date and as a number.
-- uses: vendor_headers
WITH numbered AS (
  SELECT file_id, feed, symbol, header,
    unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
  FROM vendor_headers
  WHERE status = 'ok'
)
SELECT *, string_split(line, ',') AS fields, len(fields) = len(header) AS is_good,
  [CASE WHEN regexp_full_match(text, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *') AND trim(text) >= '0001'
      THEN TRY_CAST(trim(text) AS DATE) END
   FOR text IN fields] AS dates,
  [CASE WHEN regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
           AND isfinite(TRY_CAST(trim(text) AS DOUBLE))
      THEN TRY_CAST(trim(text) AS DOUBLE) END
   FOR text IN fields] AS numbers
FROM numbered
WHERE line_no > 1 AND line <> ''

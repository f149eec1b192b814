-- uses: vendor_headers, vendor_lines
SELECT file_id, feed, status,
  count(*) FILTER (is_good) AS good_lines, count(*) FILTER (NOT is_good) AS bad_lines
FROM vendor_headers LEFT JOIN vendor_lines USING (file_id, feed)
GROUP BY ALL

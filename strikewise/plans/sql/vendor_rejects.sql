-- uses: vendor_headers, vendor_lines
SELECT file_id, feed, file_name, line_no, if(status = 'ok', 'wrong_field_count', status) AS reason,
  line
FROM vendor_files
JOIN vendor_headers USING (file_id, feed)
LEFT JOIN vendor_lines USING (file_id, feed)
WHERE status <> 'ok' OR NOT is_good

-- Uses: csv_lines
SELECT file_name, line_number, expected_fields, found_fields, line_text
FROM csv_lines
WHERE found_fields > expected_fields

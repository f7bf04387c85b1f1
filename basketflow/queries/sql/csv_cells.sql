-- Uses: csv_lines
-- Every cell of the records that fit their header, with padding and missing values as null.
SELECT file_name, line_number, position,
       CASE WHEN fields[position] NOT IN (
           '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>',
           '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
       ) THEN fields[position] END AS cell
FROM (SELECT *, unnest(generate_series(1, expected_fields)) AS position FROM csv_lines)
WHERE line_number > 1 AND found_fields <= expected_fields

-- Uses: csv_files, csv_cells, csv_rejected_lines
SELECT file_name, table_name, count(DISTINCT line_number) AS loaded_rows,
       (SELECT count(*) FROM csv_rejected_lines r WHERE r.file_name = f.file_name) AS quarantined_rows,
       count(line_number) - count(cell) AS null_cells
FROM csv_files f
LEFT JOIN csv_cells USING (file_name)
WHERE header IS NOT NULL
GROUP BY file_name, table_name

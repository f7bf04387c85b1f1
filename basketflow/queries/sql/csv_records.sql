-- Uses: csv_files, csv_cells, csv_rejected_lines
-- The records of the loadable files, each as the list of its cells, and of those cells as ids are compared.
SELECT file_name, table_name, list(cell ORDER BY position) AS cells,
       list(coalesce(try_cast(cell AS BIGINT)::VARCHAR, cell) ORDER BY position) AS ids
FROM csv_cells
JOIN csv_files USING (file_name)
ANTI JOIN csv_rejected_lines USING (file_name)
GROUP BY file_name, table_name, line_number

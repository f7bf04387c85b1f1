-- Uses: csv_lines, csv_cells, csv_rejected_lines
WITH headers AS (
    SELECT file_name, generate_subscripts(fields, 1)::INT AS position, unnest(fields) AS column_name
    FROM csv_lines ANTI JOIN csv_rejected_lines USING (file_name)
    WHERE line_number = 1
)
SELECT file_name, position, column_name,
       CASE WHEN bool_and(regexp_full_match(cell, '\s*[+-]?\d+\s*') AND try_cast(cell AS BIGINT) IS NOT NULL)
                 FILTER (cell IS NOT NULL) THEN 'bigint'
            WHEN bool_and(regexp_full_match(cell, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')) THEN 'double'
            WHEN bool_and(lower(cell) IN ('true', 'false')) THEN 'boolean'
            ELSE 'string' END AS data_type,
       count(line_number) - count(cell) AS null_count
FROM headers
LEFT JOIN csv_cells USING (file_name, position)
GROUP BY file_name, position, column_name

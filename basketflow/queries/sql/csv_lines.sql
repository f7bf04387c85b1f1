-- Uses: csv_files
-- The header and the non-blank lines of each file, numbered and split into unquoted fields.
WITH lines AS (
    SELECT file_name, 1 AS line_number, header AS line_text FROM csv_files WHERE header IS NOT NULL
    UNION ALL
    SELECT file_name, 1 + row_number() OVER (PARTITION BY file_name ORDER BY id_linha), texto
    FROM arquivo_linhas JOIN csv_files ON file_name = caminho WHERE header IS NOT NULL
), split AS (
    SELECT *, [
        CASE WHEN starts_with(field, '"')
             THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
                  || regexp_replace(field, '^"(?:[^"]|"")*"?', '')
             ELSE field END
        FOR field IN regexp_extract_all(',' || line_text, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1)
    ] AS fields
    FROM lines
    WHERE trim(line_text, ' ') <> ''
)
SELECT *, len(fields)::INT AS found_fields,
       max(len(fields)) FILTER (line_number = 1) OVER (PARTITION BY file_name)::INT AS expected_fields
FROM split

-- The files that ingestion takes.
SELECT caminho AS file_name, lower(caminho[:-5]) AS table_name, regexp_replace(cabecalho, '^\x{FEFF}', '') AS header
FROM arquivos
WHERE ends_with(caminho, '.csv') AND NOT contains(caminho, '/')

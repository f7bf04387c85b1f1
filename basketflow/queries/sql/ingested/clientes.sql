-- Uses: csv_records
SELECT ids[1] AS id_cliente, cells[2] AS nome, cells[3] AS estado, cells[4] AS data_cadastro
FROM csv_records
WHERE table_name = 'clientes'

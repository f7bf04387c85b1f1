-- Uses: csv_records
SELECT ids[1] AS id_pedido, ids[2] AS id_cliente, cells[3] AS data_pedido,
       cells[4] AS valor_total, cells[5] AS status
FROM csv_records
WHERE table_name = 'pedidos'

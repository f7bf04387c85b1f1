-- Uses: csv_records
SELECT ids[1] AS id_pedido, ids[2] AS id_produto, cells[3] AS quantidade, cells[4] AS preco_unitario
FROM csv_records
WHERE table_name = 'itens_pedido'

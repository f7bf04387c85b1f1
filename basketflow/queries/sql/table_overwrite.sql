-- Uses: number_readings
SELECT id_pedido, id_cliente, data_pedido, amount AS valor_total, status
FROM pedidos
LEFT JOIN number_readings ON raw_text = pedidos.valor_total

-- Uses: date_readings, number_readings
SELECT id_pedido AS order_id, id_cliente AS customer_id, d.moment AS ordered_at, t.amount AS order_total, status
FROM pedidos
LEFT JOIN date_readings d ON d.raw_text = data_pedido
LEFT JOIN number_readings t ON t.raw_text = valor_total

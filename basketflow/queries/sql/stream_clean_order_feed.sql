-- Uses: date_readings, number_readings
SELECT DISTINCT id_envio AS message_id, id_pedido AS order_id, id_cliente AS customer_id, d.moment AS ordered_at,
       t.amount AS order_total, status, alterado_em AS changed_at, recebido_em AS received_at
FROM pedidos_reenvio
LEFT JOIN date_readings d ON d.raw_text = data_pedido
LEFT JOIN number_readings t ON t.raw_text = valor_total

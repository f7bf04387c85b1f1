-- Uses: date_readings, number_readings
SELECT recebido_em::DATE AS day, count(*) AS row_count, count(DISTINCT id_envio) AS message_count,
       count(DISTINCT id_envio) FILTER (recebido_em > alterado_em + INTERVAL 1 HOUR) AS late_messages,
       count(DISTINCT id_envio) FILTER (data_pedido IS NOT NULL AND moment IS NULL) AS bad_dates,
       count(DISTINCT id_envio) FILTER (valor_total IS NOT NULL AND amount IS NULL) AS bad_totals,
       count(DISTINCT id_cliente) FILTER (known IS NULL) AS unknown_customers
FROM pedidos_reenvio
LEFT JOIN date_readings d ON d.raw_text = data_pedido
LEFT JOIN number_readings t ON t.raw_text = valor_total
LEFT JOIN (SELECT DISTINCT id_cliente, true AS known FROM clientes) USING (id_cliente)
GROUP BY day

-- Uses: first_order_date, date_readings
SELECT customer_id, data_cadastro AS raw_date, first_order_at,
       CASE WHEN data_cadastro IS NULL THEN 'missing' WHEN moment IS NULL THEN 'unreadable'
            ELSE 'after_first_order' END AS reason,
       (moment::DATE - first_order_at::DATE)::INT AS days_moved
FROM clientes
JOIN first_order_date ON customer_id = id_cliente
LEFT JOIN date_readings ON raw_text = data_cadastro
WHERE moment IS NULL OR moment > first_order_at

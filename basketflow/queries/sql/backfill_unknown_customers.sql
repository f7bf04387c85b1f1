-- Uses: date_readings, missing_customer_keys
SELECT id_cliente AS customer_id, nome AS customer_name, estado AS state, moment AS registered_at
FROM clientes
LEFT JOIN date_readings ON raw_text = data_cadastro
UNION ALL
SELECT customer_id, 'Desconhecido', 'DC', TIMESTAMP '2025-01-01' FROM missing_customer_keys

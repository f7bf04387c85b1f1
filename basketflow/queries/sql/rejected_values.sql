-- Uses: date_readings, number_readings
WITH cells AS (
    SELECT 'clientes' AS table_name, 'data_cadastro' AS column_name, data_cadastro AS raw_text FROM clientes
    UNION ALL SELECT 'pedidos', 'data_pedido', data_pedido FROM pedidos
    UNION ALL SELECT 'pedidos', 'valor_total', valor_total FROM pedidos
    UNION ALL SELECT 'produtos', 'preco', preco FROM produtos
    UNION ALL SELECT 'itens_pedido', 'preco_unitario', preco_unitario FROM itens_pedido
    UNION ALL SELECT 'itens_pedido', 'quantidade', quantidade FROM itens_pedido
)
SELECT table_name, column_name, raw_text, count(*) AS row_count
FROM cells
LEFT JOIN date_readings USING (raw_text)
LEFT JOIN number_readings USING (raw_text)
WHERE raw_text IS NOT NULL
  AND CASE WHEN column_name LIKE 'data%' THEN moment IS NULL
           WHEN column_name = 'quantidade' THEN quantity IS NULL
           ELSE amount IS NULL END
GROUP BY ALL

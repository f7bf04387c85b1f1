-- Uses: completeness_profile
WITH raw AS (
    SELECT 'clientes_silver' AS table_name, 'clientes' AS label, count(*) AS raw_rows FROM clientes
    UNION ALL SELECT 'pedidos_silver', 'pedidos', count(*) FROM pedidos
    UNION ALL SELECT 'produtos_silver', 'produtos', count(*) FROM produtos
    UNION ALL SELECT 'itens_pedido_silver', 'itens', count(*) FROM itens_pedido
)
SELECT raw.table_name, raw_rows, coalesce(row_count, 0) AS silver_rows, coalesce(null_cells, 0) AS null_cells
FROM raw
LEFT JOIN completeness_profile p ON p.table_name = raw.label

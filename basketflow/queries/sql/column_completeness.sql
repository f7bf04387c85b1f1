-- Uses: silver_cells
WITH raw AS (
    SELECT 'clientes' AS table_name, unnest(['customer_id', 'customer_name', 'state', 'registered_at']) AS column_name,
           count(*) - unnest([count(id_cliente), count(nome), count(estado), count(data_cadastro)]) AS raw_nulls
    FROM clientes
    UNION ALL
    SELECT 'pedidos', unnest(['order_id', 'customer_id', 'ordered_at', 'order_total', 'status']),
           count(*)
               - unnest([count(id_pedido), count(id_cliente), count(data_pedido), count(valor_total), count(status)])
    FROM pedidos
    UNION ALL
    SELECT 'produtos', unnest(['product_id', 'product_name', 'category', 'list_price']),
           count(*) - unnest([count(id_produto), count(nome_produto), count(categoria), count(preco)])
    FROM produtos
    UNION ALL
    SELECT 'itens', unnest(['order_id', 'product_id', 'quantity', 'unit_price']),
           count(*) - unnest([count(id_pedido), count(id_produto), count(quantidade), count(preco_unitario)])
    FROM itens_pedido
)
SELECT table_name, column_name, raw_nulls, count(*) - count(cell) AS silver_nulls,
       count(DISTINCT cell) AS distinct_values, 100 - silver_nulls / count(*) * 100 AS fill_pct
FROM silver_cells
JOIN raw USING (table_name, column_name)
GROUP BY table_name, column_name, raw_nulls

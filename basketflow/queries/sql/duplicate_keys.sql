WITH versions AS (
    SELECT 'clientes' AS table_name, id_cliente AS id, count(*) AS copies
    FROM clientes GROUP BY id_cliente, nome, estado, data_cadastro
    UNION ALL
    SELECT 'pedidos', id_pedido, count(*) FROM pedidos GROUP BY id_pedido, id_cliente, data_pedido, valor_total, status
    UNION ALL
    SELECT 'produtos', id_produto, count(*) FROM produtos GROUP BY id_produto, nome_produto, categoria, preco
), uses AS (
    SELECT 'clientes' AS table_name, id_cliente AS id, count(*) AS used FROM pedidos GROUP BY id_cliente
    UNION ALL SELECT 'pedidos', id_pedido, count(*) FROM itens_pedido GROUP BY id_pedido
    UNION ALL SELECT 'produtos', id_produto, count(*) FROM itens_pedido GROUP BY id_produto
)
SELECT table_name, id, sum(copies)::BIGINT AS row_count, count(*) AS version_count,
       coalesce(max(used), 0) AS referring_rows
FROM versions
LEFT JOIN uses USING (table_name, id)
WHERE id IS NOT NULL
GROUP BY table_name, id
HAVING sum(copies) > 1

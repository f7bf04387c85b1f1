SELECT 'products' AS relation, id_produto AS missing_id, count(*) AS row_count
FROM itens_pedido ANTI JOIN produtos USING (id_produto) GROUP BY id_produto
UNION ALL
SELECT 'orders', id_pedido, count(*) FROM itens_pedido ANTI JOIN pedidos USING (id_pedido) GROUP BY id_pedido
UNION ALL
SELECT 'customers', id_cliente, count(*) FROM pedidos ANTI JOIN clientes USING (id_cliente) GROUP BY id_cliente

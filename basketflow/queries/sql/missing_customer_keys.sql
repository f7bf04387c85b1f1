SELECT DISTINCT id_cliente AS customer_id FROM pedidos ANTI JOIN clientes USING (id_cliente)

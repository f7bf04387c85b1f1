-- Uses: number_readings
SELECT id_pedido AS order_id, id_produto AS product_id, quantidade AS quantity, amount AS unit_price
FROM itens_pedido
LEFT JOIN number_readings ON raw_text = preco_unitario

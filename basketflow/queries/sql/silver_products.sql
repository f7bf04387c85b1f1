-- Uses: text_repairs, number_readings
SELECT id_produto AS product_id, n.repaired_text AS product_name, c.repaired_text AS category, p.amount AS list_price
FROM produtos
LEFT JOIN text_repairs n ON n.raw_text = nome_produto
LEFT JOIN text_repairs c ON c.raw_text = categoria
LEFT JOIN number_readings p ON p.raw_text = preco

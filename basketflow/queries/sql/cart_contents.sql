-- Uses: silver_products
SELECT DISTINCT id_carrinho AS cart_id, product_name
FROM itens_carrinho
JOIN silver_products ON product_id = id_produto
WHERE product_name IS NOT NULL

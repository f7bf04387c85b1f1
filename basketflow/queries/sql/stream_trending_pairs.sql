-- Uses: silver_products
WITH added AS (
    SELECT DISTINCT adicionado_em::DATE AS day, id_carrinho, product_name
    FROM itens_carrinho
    JOIN silver_products ON product_id = id_produto
), pairs AS (
    SELECT day, a.product_name AS product_a, b.product_name AS product_b, count(*) AS cart_count
    FROM added a
    JOIN added b USING (day, id_carrinho)
    WHERE a.product_name < b.product_name
    GROUP BY ALL
)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY cart_count DESC, product_a, product_b)::INT AS rank,
       product_a, product_b, cart_count
FROM pairs
WHERE cart_count >= 2
QUALIFY rank <= 10

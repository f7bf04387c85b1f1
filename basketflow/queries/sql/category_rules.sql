-- Uses: silver_products
WITH members AS (
    SELECT * FROM (
        SELECT DISTINCT id_pedido, category
        FROM itens_pedido
        JOIN silver_products ON product_id = id_produto
        WHERE category IS NOT NULL AND id_pedido IN (SELECT id_pedido FROM pedidos WHERE status IS NOT NULL)
    )
    QUALIFY count(*) OVER (PARTITION BY id_pedido) > 1
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY category) AS holders, count(DISTINCT id_pedido) OVER () AS total FROM members
)
SELECT a.category AS antecedent, b.category AS consequent, count(*) AS pair_count,
       count(*) / max(total) * 100 AS support_pct, count(*) / max(holders) * 100 AS confidence_pct
FROM counted a
JOIN members b USING (id_pedido)
WHERE a.category <> b.category
GROUP BY ALL
HAVING count(*) >= 2

-- Uses: silver_orders, silver_products
-- Each name once per order that has a status, with the size of that order's basket.
WITH placed AS (
    SELECT order_id, min(customer_id) AS customer_id, min(ordered_at) AS ordered_at
    FROM silver_orders
    WHERE status IS NOT NULL
    GROUP BY order_id
), members AS (
    SELECT DISTINCT order_id, customer_id, ordered_at, product_name
    FROM itens_pedido
    JOIN placed ON order_id = id_pedido
    JOIN silver_products ON product_id = id_produto
    WHERE product_name IS NOT NULL
)
SELECT *, count(*) OVER (PARTITION BY order_id)::INT AS basket_size FROM members

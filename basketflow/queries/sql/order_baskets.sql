-- Uses: basket_members
SELECT order_id, customer_id, ordered_at, list(product_name ORDER BY product_name) AS products, basket_size
FROM basket_members
GROUP BY ALL

-- Uses: line_revenue, silver_orders
SELECT order_id, product_id, customer_id, ordered_at, status, i.line_revenue
FROM line_revenue i
JOIN silver_orders USING (order_id)

-- Uses: line_revenue, silver_orders, silver_products, silver_customers
SELECT i.order_id, i.product_id, o.customer_id, ordered_at, status,
       coalesce(order_total, 0)::DECIMAL(18, 4) AS order_total,
       product_name, category, list_price, customer_name, state, registered_at, quantity, unit_price, i.line_revenue
FROM line_revenue i
JOIN silver_orders o ON o.order_id = i.order_id
LEFT JOIN silver_products p ON p.product_id = i.product_id
LEFT JOIN silver_customers c ON c.customer_id IS NOT DISTINCT FROM o.customer_id

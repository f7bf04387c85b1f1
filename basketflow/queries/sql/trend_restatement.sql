-- Uses: line_revenue, silver_orders, orders_upsert, silver_products, silver_customers, status_readings
WITH versions AS (
    SELECT *, false AS restated FROM silver_orders
    UNION ALL SELECT * EXCLUDE (action), true FROM orders_upsert
)
SELECT date_trunc('month', ordered_at)::DATE AS month,
       coalesce(sum(i.line_revenue) FILTER (NOT restated), 0)::DOUBLE AS revenue_before,
       coalesce(sum(i.line_revenue) FILTER (restated), 0)::DOUBLE AS revenue_after,
       count(DISTINCT i.order_id) FILTER (NOT restated) AS orders_before,
       count(DISTINCT i.order_id) FILTER (restated) AS orders_after
FROM line_revenue i
JOIN versions o ON o.order_id = i.order_id
JOIN status_readings ON raw_text = o.status
LEFT JOIN silver_products p ON p.product_id = i.product_id
LEFT JOIN silver_customers c ON c.customer_id IS NOT DISTINCT FROM o.customer_id
WHERE stripped = 'Entregue' AND ordered_at IS NOT NULL
GROUP BY month

-- Uses: silver_orders, line_revenue
WITH sums AS (SELECT order_id, count(*) AS lines, sum(i.line_revenue) AS amount FROM line_revenue i GROUP BY order_id)
SELECT order_id, o.order_total::DOUBLE AS order_total, coalesce(lines, 0) AS line_count,
       coalesce(amount, 0)::DOUBLE AS line_total,
       CASE WHEN lines IS NULL THEN 'no_lines' WHEN o.order_total IS NULL THEN 'no_total'
            WHEN abs(o.order_total - amount) <= 0.01 THEN 'match' ELSE 'mismatch' END AS verdict
FROM silver_orders o
LEFT JOIN sums USING (order_id)
WHERE order_id IS NOT NULL

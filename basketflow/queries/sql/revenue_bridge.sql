-- Uses: line_revenue, silver_orders, sales_model, dated_sales
WITH staged AS (
    SELECT 'all_lines' AS stage, order_id, i.line_revenue AS amount FROM line_revenue i
    UNION ALL SELECT 'with_order', order_id, i.line_revenue FROM line_revenue i SEMI JOIN silver_orders USING (order_id)
    UNION ALL SELECT 'model', order_id, line_revenue FROM sales_model
    UNION ALL SELECT 'with_status', order_id, line_revenue FROM sales_model WHERE status IS NOT NULL
    UNION ALL SELECT 'dated', order_id, line_revenue FROM dated_sales
)
SELECT stage, count(amount) AS line_count, count(DISTINCT order_id) AS order_count,
       coalesce(sum(amount), 0)::DOUBLE AS revenue
FROM (VALUES ('all_lines'), ('with_order'), ('model'), ('with_status'), ('dated')) stages(stage)
LEFT JOIN staged USING (stage)
GROUP BY stage

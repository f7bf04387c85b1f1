-- Uses: sales_model
SELECT customer_id, count(DISTINCT order_id) AS order_count, sum(line_revenue)::DOUBLE AS revenue,
       revenue / order_count AS average_ticket, min(ordered_at) AS first_order_at, max(ordered_at) AS last_order_at,
       (DATE '2025-01-01' - last_order_at::DATE)::INT AS days_since_last
FROM sales_model
WHERE status IS NOT NULL AND customer_id IS NOT NULL
GROUP BY customer_id

-- Uses: silver_orders
SELECT customer_id, min(ordered_at) AS first_order_at
FROM silver_orders
WHERE customer_id IS NOT NULL AND ordered_at IS NOT NULL
GROUP BY customer_id

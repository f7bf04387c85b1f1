-- Uses: backfill_unknown_customers, first_order_date
SELECT customer_id, customer_name, state, least(registered_at, first_order_at) AS registered_at
FROM backfill_unknown_customers
LEFT JOIN first_order_date USING (customer_id)

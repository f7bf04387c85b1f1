-- Uses: line_revenue, silver_orders, silver_products, silver_customers
WITH kept_customers AS (
    SELECT DISTINCT ON (customer_id) * FROM silver_customers
    ORDER BY customer_id, (customer_name IS NULL)::INT + (state IS NULL)::INT + (registered_at IS NULL)::INT,
             customer_name, state, registered_at
), kept_orders AS (
    SELECT DISTINCT ON (order_id) * FROM silver_orders
    ORDER BY order_id,
             (customer_id IS NULL)::INT + (ordered_at IS NULL)::INT + (order_total IS NULL)::INT + (status IS NULL)::INT,
             customer_id, ordered_at, order_total, status
), kept_products AS (
    SELECT DISTINCT ON (product_id) * FROM silver_products
    ORDER BY product_id, (product_name IS NULL)::INT + (category IS NULL)::INT + (list_price IS NULL)::INT,
             product_name, category, list_price
)
SELECT order_id, product_id, customer_id, ordered_at, status, product_name, category,
       if(customer_id IS NULL, 'DC', state) AS state, i.line_revenue
FROM line_revenue i
JOIN kept_orders USING (order_id)
LEFT JOIN kept_products USING (product_id)
LEFT JOIN kept_customers USING (customer_id)

-- Uses: customer_products
WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY product_name) AS buyers FROM customer_products QUALIFY buyers >= 5
)
SELECT a.product_name AS product_a, b.product_name AS product_b, count(*) AS shared_buyers,
       count(*) / (a.buyers + b.buyers - count(*)) AS similarity
FROM sized a
JOIN sized b USING (customer_id)
WHERE a.product_name < b.product_name
GROUP BY a.product_name, b.product_name, a.buyers, b.buyers
HAVING count(*) * 10 >= 3 * (a.buyers + b.buyers - count(*))

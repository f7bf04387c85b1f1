-- Uses: customer_products, association_rules
WITH candidates AS (
    SELECT customer_id, consequent AS product_name, max(confidence_pct) AS confidence_pct
    FROM customer_products
    JOIN association_rules ON antecedent = customer_products.product_name
    GROUP BY customer_id, consequent
)
SELECT customer_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY confidence_pct DESC, product_name)::INT AS rank,
       product_name, confidence_pct
FROM candidates
ANTI JOIN customer_products USING (customer_id, product_name)
QUALIFY rank <= 10

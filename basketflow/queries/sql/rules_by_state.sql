-- Uses: sales_model
WITH members AS (
    SELECT * FROM (
        SELECT DISTINCT state, order_id, product_name
        FROM sales_model
        WHERE status IS NOT NULL AND state IS NOT NULL AND product_name IS NOT NULL
    )
    QUALIFY count(*) OVER (PARTITION BY state, order_id) > 1
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY state, product_name) AS holders,
           count(DISTINCT order_id) OVER (PARTITION BY state) AS total
    FROM members
)
SELECT state, a.product_name AS antecedent, b.product_name AS consequent, count(*) AS pair_count,
       count(*) / max(total) * 100 AS support_pct, count(*) / max(holders) * 100 AS confidence_pct
FROM counted a
JOIN members b USING (state, order_id)
WHERE a.product_name <> b.product_name
GROUP BY ALL
HAVING count(*) >= 2

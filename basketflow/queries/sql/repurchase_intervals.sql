-- Uses: basket_members
WITH days AS (
    SELECT DISTINCT product_name, customer_id, ordered_at::DATE AS day
    FROM basket_members
    WHERE customer_id IS NOT NULL AND ordered_at IS NOT NULL
), gaps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY product_name, customer_id ORDER BY day) AS gap FROM days
)
SELECT product_name, count(DISTINCT customer_id) AS buyers,
       count(DISTINCT customer_id) FILTER (gap IS NOT NULL) AS repeat_buyers,
       count(gap) AS repurchases, avg(gap) AS mean_days_between
FROM gaps
GROUP BY product_name

-- Uses: basket_members
WITH bought AS (
    SELECT DISTINCT customer_id, product_name, ordered_at::DATE AS day
    FROM basket_members
    WHERE customer_id IS NOT NULL AND ordered_at IS NOT NULL
), bounds AS (
    SELECT count(DISTINCT customer_id) AS total, greatest(10, (total + 19) // 20) AS threshold FROM bought
), steps AS (
    SELECT * FROM bought
    QUALIFY count(DISTINCT customer_id) OVER (PARTITION BY product_name) >= (SELECT threshold FROM bounds)
), one AS (
    SELECT customer_id, [product_name] AS products, min(day) AS done FROM steps GROUP BY ALL
), two AS (
    SELECT customer_id, list_append(one.products, product_name) AS products, min(day) AS done
    FROM one JOIN steps USING (customer_id) WHERE day > one.done GROUP BY ALL
), common_two AS (
    SELECT * FROM two QUALIFY count(*) OVER (PARTITION BY products) >= (SELECT threshold FROM bounds)
), three AS (
    SELECT customer_id, list_append(common_two.products, product_name) AS products
    FROM common_two
    JOIN (SELECT customer_id, product_name, max(day) AS last_day FROM steps GROUP BY ALL) USING (customer_id)
    WHERE last_day > done
)
SELECT products, count(*) AS customer_count, count(*) / max(total) * 100 AS support_pct
FROM (SELECT products FROM two UNION ALL SELECT products FROM three), bounds
GROUP BY products
HAVING count(*) >= max(threshold)

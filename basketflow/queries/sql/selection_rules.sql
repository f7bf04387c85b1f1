-- Uses: selected_lines
WITH members AS (
    SELECT * FROM (SELECT DISTINCT filter_id, order_id, product_name FROM selected_lines WHERE product_name IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY filter_id, order_id) > 1
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY filter_id, product_name) AS antecedent_count FROM members
)
SELECT filter_id, a.product_name AS antecedent, b.product_name AS consequent, antecedent_count, count(*) AS pair_count
FROM counted a
JOIN members b USING (filter_id, order_id)
WHERE a.product_name <> b.product_name
GROUP BY ALL
HAVING count(*) >= 2

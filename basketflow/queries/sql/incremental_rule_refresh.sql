-- Uses: basket_members, basket_pairs
WITH dated AS (
    SELECT DISTINCT order_id, basket_size, year(ordered_at) AS load_year FROM basket_members
), loaded AS (
    SELECT coalesce(loads.load_year::VARCHAR, 'undated') AS load_name, order_id,
           count(*) OVER (PARTITION BY loads.load_year) AS total
    FROM (SELECT DISTINCT load_year FROM dated) loads
    JOIN dated ON loads.load_year IS NULL OR dated.load_year <= loads.load_year
    WHERE basket_size > 1
), holders AS (
    SELECT load_name, product_name AS antecedent, count(*) AS baskets
    FROM loaded JOIN basket_members USING (order_id)
    GROUP BY ALL
)
SELECT load_name, antecedent, consequent, count(*) AS pair_count, count(*) / max(total) * 100 AS support_pct,
       count(*) / max(baskets) * 100 AS confidence_pct
FROM loaded
JOIN basket_pairs USING (order_id)
JOIN holders USING (load_name, antecedent)
GROUP BY ALL
HAVING count(*) >= 2

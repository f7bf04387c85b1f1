-- Uses: order_baskets
WITH transitions AS (
    SELECT products, lead(products) OVER (PARTITION BY customer_id ORDER BY ordered_at, order_id) AS later
    FROM order_baskets
    WHERE customer_id IS NOT NULL AND ordered_at IS NOT NULL
), starts AS (
    SELECT *, count(*) OVER (PARTITION BY antecedent) AS holders
    FROM (SELECT unnest(products) AS antecedent, later FROM transitions WHERE later IS NOT NULL)
)
SELECT antecedent, consequent, count(*) AS transition_count, count(*) / max(holders) * 100 AS confidence_pct
FROM (SELECT antecedent, unnest(later) AS consequent, holders FROM starts)
GROUP BY ALL
HAVING count(*) >= 2

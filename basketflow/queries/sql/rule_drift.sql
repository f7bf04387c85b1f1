-- Uses: basket_members, basket_pairs
WITH holders AS (
    SELECT date_trunc('quarter', ordered_at)::DATE AS quarter, product_name AS antecedent, count(*) AS baskets
    FROM basket_members
    WHERE basket_size > 1
    GROUP BY ALL
), quarterly AS (
    SELECT quarter, antecedent, consequent, count(*) AS pair_count, count(*) / max(baskets) * 100 AS confidence_pct
    FROM (SELECT *, date_trunc('quarter', ordered_at)::DATE AS quarter FROM basket_pairs)
    JOIN holders USING (quarter, antecedent)
    GROUP BY ALL
    HAVING count(*) >= 2
), previous AS (
    SELECT (quarter + INTERVAL 3 MONTH)::DATE AS quarter, antecedent, consequent,
           pair_count AS previous_pair_count, confidence_pct AS previous_confidence_pct
    FROM quarterly
)
SELECT *, CASE WHEN previous_pair_count IS NULL THEN 'new' WHEN pair_count IS NULL THEN 'lost' ELSE 'kept' END AS change
FROM quarterly
FULL JOIN previous USING (quarter, antecedent, consequent)
WHERE quarter > (SELECT min(ordered_at) FROM basket_members) AND quarter <= (SELECT max(ordered_at) FROM basket_members)

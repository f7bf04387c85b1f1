-- Uses: basket_members, association_rules
WITH holders AS (SELECT product_name, count(*) AS baskets FROM basket_members GROUP BY product_name)
SELECT antecedent, consequent, pair_count, pair_count / total * 100 AS support_pct,
       pair_count / a.baskets * 100 AS confidence_pct, pair_count * total / (a.baskets * c.baskets) AS lift
FROM (SELECT count(DISTINCT order_id) AS total FROM basket_members), association_rules
JOIN holders a ON a.product_name = antecedent
JOIN holders c ON c.product_name = consequent

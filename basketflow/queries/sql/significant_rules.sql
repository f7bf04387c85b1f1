-- Uses: rule_lift, basket_members
WITH expected AS (
    SELECT *, pair_count / lift AS by_chance
    FROM rule_lift,
         (SELECT count(DISTINCT order_id) AS total, count(DISTINCT product_name) AS names FROM basket_members)
    WHERE lift > 1
)
SELECT antecedent, consequent, pair_count, confidence_pct, lift,
       pair_count * ln(lift) - pair_count + by_chance AS evidence
FROM expected
WHERE evidence >= ln(names * (names - 1) / 2 / 0.05)

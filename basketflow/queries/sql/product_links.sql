-- Uses: association_rules, item_frequency
-- The rules that reach a confidence of 20 percent in both directions.
SELECT antecedent, consequent
FROM association_rules
JOIN item_frequency a ON a.product_name = antecedent
JOIN item_frequency c ON c.product_name = consequent
WHERE pair_count * 5 >= greatest(a.basket_count, c.basket_count)

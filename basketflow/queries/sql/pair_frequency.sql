-- Uses: basket_pairs
SELECT antecedent AS product_a, consequent AS product_b, count(*) AS pair_count
FROM basket_pairs
WHERE antecedent < consequent
GROUP BY ALL

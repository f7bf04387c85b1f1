-- Uses: basket_pairs, item_frequency
SELECT antecedent, consequent, pair_count, pair_count / total_baskets * 100 AS support_pct,
       pair_count / basket_count * 100 AS confidence_pct
FROM (SELECT antecedent, consequent, count(*) AS pair_count FROM basket_pairs GROUP BY ALL)
JOIN item_frequency ON product_name = antecedent
WHERE pair_count >= 2

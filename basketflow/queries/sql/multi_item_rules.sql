-- Uses: frequent_itemsets
WITH splits AS (
    SELECT [name FOR name IN products IF name <> consequent] AS antecedents, consequent, basket_count, support_pct
    FROM (SELECT *, unnest(products) AS consequent FROM frequent_itemsets)
), rules AS (
    SELECT splits.*, f.basket_count AS holders FROM splits JOIN frequent_itemsets f ON f.products = antecedents
)
SELECT antecedents, consequent, basket_count, support_pct, basket_count / holders * 100 AS confidence_pct,
       NOT EXISTS (
           SELECT 1 FROM rules simpler
           WHERE simpler.consequent = r.consequent AND len(simpler.antecedents) < len(r.antecedents)
             AND list_has_all(r.antecedents, simpler.antecedents)
             AND simpler.basket_count * r.holders >= r.basket_count * simpler.holders
       ) AS improves
FROM rules r
WHERE len(antecedents) >= 2 AND 2 * basket_count >= holders

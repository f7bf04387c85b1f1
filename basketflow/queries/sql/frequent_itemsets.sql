-- Uses: basket_members, item_frequency
WITH RECURSIVE singles AS (
    SELECT product_name, list(order_id) AS holders, total_baskets,
           greatest(10, (total_baskets + 999) // 1000) AS threshold
    FROM basket_members
    JOIN item_frequency USING (product_name)
    WHERE basket_size > 1
    GROUP BY product_name, total_baskets
    HAVING count(*) >= threshold
), itemsets AS (
    SELECT [product_name] AS products, holders, total_baskets, threshold FROM singles
    UNION ALL
    SELECT list_append(products, product_name), list(order_id), total_baskets, threshold
    FROM (SELECT products, unnest(holders) AS order_id, total_baskets, threshold FROM itemsets)
    JOIN (SELECT product_name, unnest(holders) AS order_id FROM singles) USING (order_id)
    WHERE product_name > products[-1]
    GROUP BY products, product_name, total_baskets, threshold
    HAVING count(*) >= threshold
), contained AS (
    SELECT [name FOR name IN products IF name <> left_out] AS products
    FROM (SELECT products, unnest(products) AS left_out FROM itemsets)
)
SELECT products, len(products)::INT AS itemset_size, len(holders) AS basket_count,
       len(holders) / total_baskets * 100 AS support_pct,
       NOT EXISTS (SELECT 1 FROM contained WHERE contained.products = itemsets.products) AS maximal
FROM itemsets

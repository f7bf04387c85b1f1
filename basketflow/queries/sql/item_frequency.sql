-- Uses: basket_members
SELECT product_name, count(*) AS basket_count, total_baskets, basket_count / total_baskets * 100 AS share_pct
FROM basket_members, (SELECT count(DISTINCT order_id) AS total_baskets FROM basket_members WHERE basket_size > 1)
WHERE basket_size > 1
GROUP BY product_name, total_baskets

-- Uses: pair_frequency, item_frequency
SELECT product_a, product_b, pair_count AS count_estimate, total_baskets
FROM pair_frequency
JOIN item_frequency ON product_name = product_a
WHERE pair_count * 1000 >= total_baskets

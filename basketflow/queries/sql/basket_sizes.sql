-- Uses: order_baskets
SELECT basket_size::BIGINT AS basket_size, count(*) AS basket_count,
       (count(*) * basket_size * (basket_size - 1) // 2)::BIGINT AS pair_count
FROM order_baskets
GROUP BY order_baskets.basket_size

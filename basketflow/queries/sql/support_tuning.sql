-- Uses: silver_products, association_rules, item_frequency
WITH thresholds(min_support) AS (VALUES (2), (5), (20), (100)),
contents AS (
    SELECT id_carrinho AS cart_id, product_name,
           row_number() OVER (PARTITION BY cart_id ORDER BY min(adicionado_em) DESC, product_name DESC) = 1 AS is_hidden
    FROM itens_carrinho JOIN silver_products ON product_id = id_produto
    WHERE product_name IS NOT NULL
    GROUP BY cart_id, product_name
    QUALIFY count(*) OVER (PARTITION BY cart_id) > 1
),
hidden AS (SELECT cart_id, product_name AS wanted FROM contents WHERE is_hidden),
shown AS (SELECT cart_id, product_name FROM contents WHERE NOT is_hidden),
offers AS (
    SELECT min_support, cart_id, consequent AS product_name, max(confidence_pct) AS merit
    FROM shown
    JOIN association_rules ON antecedent = shown.product_name
    JOIN thresholds ON pair_count >= min_support
    GROUP BY min_support, cart_id, consequent
    UNION ALL SELECT NULL, cart_id, product_name, basket_count FROM hidden, item_frequency
),
suggested AS (
    SELECT min_support, product_name = wanted AS is_hit,
           row_number() OVER (PARTITION BY min_support, cart_id ORDER BY merit DESC, product_name) AS rank
    FROM offers ANTI JOIN shown USING (cart_id, product_name) JOIN hidden USING (cart_id)
    QUALIFY rank <= 10
)
SELECT t.min_support,
       (SELECT count(*) FROM association_rules WHERE pair_count >= t.min_support) AS rule_count,
       (SELECT count(*) FROM hidden) AS tested_carts,
       count(*) FILTER (rank = 1) AS served_carts,
       count(*) FILTER (is_hit) AS hits,
       coalesce(sum(1 / rank) FILTER (is_hit), 0) / (SELECT nullif(count(*), 0) FROM hidden) AS mean_reciprocal_rank,
       (SELECT count(*) FROM suggested WHERE min_support IS NULL AND is_hit) AS baseline_hits
FROM thresholds t LEFT JOIN suggested USING (min_support)
GROUP BY t.min_support

-- Uses: product_links
WITH RECURSIVE reached AS (
    SELECT antecedent AS product_name, antecedent AS origin
    FROM product_links
    GROUP BY ALL
    HAVING antecedent < min(consequent)
    UNION
    SELECT consequent, origin FROM reached JOIN product_links ON antecedent = product_name WHERE origin < consequent
), families AS (
    SELECT product_name, min(origin) AS family FROM reached GROUP BY product_name
)
SELECT product_name, family, count(*) OVER (PARTITION BY family) AS family_size,
       (SELECT count(*) FROM product_links WHERE antecedent = product_name) AS link_count
FROM families

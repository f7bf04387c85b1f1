-- Uses: basket_members, basket_pairs
WITH holders AS (
    SELECT product_name AS antecedent, count(*) FILTER (ordered_at < DATE '2024-10-01') AS train_antecedent_count,
           count(*) FILTER (ordered_at >= DATE '2024-10-01') AS test_antecedent_count
    FROM basket_members
    WHERE basket_size > 1
    GROUP BY product_name
), pairs AS (
    SELECT antecedent, consequent, count(*) FILTER (ordered_at < DATE '2024-10-01') AS train_pair_count,
           count(*) FILTER (ordered_at >= DATE '2024-10-01') AS test_pair_count
    FROM basket_pairs
    GROUP BY ALL
)
SELECT antecedent, consequent, train_pair_count,
       train_pair_count / train_antecedent_count * 100 AS train_confidence_pct,
       test_antecedent_count, test_pair_count,
       test_pair_count / nullif(test_antecedent_count, 0) * 100 AS test_confidence_pct
FROM pairs
JOIN holders USING (antecedent)
WHERE train_pair_count >= 2

-- Uses: selection_rules
WITH ranked AS (
    SELECT *, pair_count * 1000 // antecedent_count AS floored,
           floored + (2 * (pair_count * 1000 % antecedent_count) + floored % 2 > antecedent_count)::INT AS tenths,
           row_number() OVER (
               PARTITION BY filter_id ORDER BY pair_count / antecedent_count DESC, antecedent, consequent
           )::INT AS rank
    FROM selection_rules
)
SELECT filter_id, rank, antecedent, consequent, pair_count / antecedent_count * 100 AS confidence_pct,
       printf('%d.%d%%', tenths // 10, tenths % 10) AS confidence_text
FROM ranked
WHERE rank <= 10

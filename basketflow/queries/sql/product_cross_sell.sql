-- Uses: association_rules
SELECT antecedent, row_number() OVER (PARTITION BY antecedent ORDER BY pair_count DESC, consequent)::INT AS rank,
       consequent, pair_count, confidence_pct
FROM association_rules
QUALIFY rank <= 10

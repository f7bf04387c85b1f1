-- Uses: association_rules
SELECT row_number() OVER (ORDER BY confidence_pct DESC, antecedent, consequent) AS rank, * FROM association_rules

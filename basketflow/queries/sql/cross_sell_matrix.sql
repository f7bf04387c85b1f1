-- Uses: ranked_rules
SELECT antecedent, consequent, rank::INT AS rank, pair_count, confidence_pct FROM ranked_rules WHERE rank <= 30

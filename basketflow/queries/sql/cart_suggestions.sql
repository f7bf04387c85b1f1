-- Uses: cart_contents, association_rules
WITH candidates AS (
    SELECT c.cart_id, consequent, antecedent, confidence_pct
    FROM cart_contents c
    JOIN association_rules ON antecedent = c.product_name
    ANTI JOIN cart_contents held ON held.cart_id = c.cart_id AND held.product_name = consequent
    QUALIFY row_number() OVER (PARTITION BY c.cart_id, consequent ORDER BY confidence_pct DESC, antecedent) = 1
)
SELECT cart_id, row_number() OVER (PARTITION BY cart_id ORDER BY confidence_pct DESC, consequent)::INT AS rank,
       consequent, antecedent, confidence_pct
FROM candidates
QUALIFY rank <= 10

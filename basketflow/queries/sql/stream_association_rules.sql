-- Uses: association_rules
SELECT * FROM association_rules

-- Uses: basket_members
SELECT DISTINCT customer_id, product_name FROM basket_members WHERE customer_id IS NOT NULL

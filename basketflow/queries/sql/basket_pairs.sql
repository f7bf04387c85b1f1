-- Uses: basket_members
-- Each ordered pair of different names once per basket that holds both.
SELECT order_id, a.ordered_at, a.product_name AS antecedent, b.product_name AS consequent
FROM basket_members a
JOIN basket_members b USING (order_id)
WHERE a.product_name <> b.product_name

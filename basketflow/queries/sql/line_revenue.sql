-- Uses: silver_items, number_readings
SELECT *, (quantity::DECIMAL(19, 3) * unit_price)::DECIMAL(31, 7) AS line_revenue
FROM (
    SELECT order_id, product_id,
           coalesce(n.quantity, 0)::DECIMAL(12, 3) AS quantity, coalesce(unit_price, 0)::DECIMAL(18, 4) AS unit_price
    FROM silver_items i
    LEFT JOIN number_readings n ON n.raw_text = i.quantity
)

-- Uses: line_revenue
WITH prices AS (
    SELECT product_id, unit_price, count(*) AS line_count, sum(quantity)::DOUBLE AS units,
           first(unit_price) OVER (PARTITION BY product_id ORDER BY count(*) DESC, unit_price) AS usual_price
    FROM line_revenue
    WHERE product_id IS NOT NULL AND unit_price > 0
    GROUP BY product_id, unit_price
)
SELECT product_id, unit_price, usual_price, line_count, units * (unit_price - usual_price)::DOUBLE AS excess_revenue
FROM prices
WHERE greatest(unit_price, usual_price) >= 5 * least(unit_price, usual_price)::DECIMAL(28, 4)

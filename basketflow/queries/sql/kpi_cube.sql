-- Uses: sales_model, status_readings
SELECT grouping(stripped) = 0 AS by_status, grouping(state) = 0 AS by_state, grouping(category) = 0 AS by_category,
       stripped AS status, state, category, count(DISTINCT order_id) AS order_count, count(*) AS line_count,
       coalesce(sum(line_revenue), 0)::DOUBLE AS revenue,
       coalesce(revenue / nullif(order_count, 0), 0) AS average_ticket,
       coalesce(line_count / nullif(order_count, 0), 0) AS items_per_basket
FROM sales_model
LEFT JOIN status_readings ON raw_text = sales_model.status
GROUP BY CUBE (stripped, state, category)

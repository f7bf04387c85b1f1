-- Uses: conform_columns
SELECT order_id, count(*) AS line_count,
       coalesce(sum(line_revenue) FILTER (NOT isnan(line_revenue)), 0) AS stored_revenue,
       coalesce(sum(order_total), 0)::DOUBLE AS fallback_revenue, 0::DOUBLE AS bare_revenue
FROM conform_columns
GROUP BY order_id

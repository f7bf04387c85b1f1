-- Uses: selected_lines
SELECT filter_id, date_trunc('month', ordered_at)::DATE AS month, sum(line_revenue)::DOUBLE AS revenue,
       count(DISTINCT order_id) AS order_count
FROM selected_lines
WHERE ordered_at IS NOT NULL
GROUP BY ALL

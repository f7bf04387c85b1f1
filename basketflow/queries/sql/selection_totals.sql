-- Uses: selected_lines
SELECT id_filtro AS filter_id, count(DISTINCT order_id) AS order_count, count(order_id) AS line_count,
       coalesce(sum(line_revenue), 0) AS amount
FROM filtros
LEFT JOIN selected_lines ON selected_lines.filter_id = id_filtro
GROUP BY id_filtro

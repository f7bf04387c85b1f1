-- Uses: selection_tests
SELECT id_filtro AS filter_id, count(order_id) AS all_lines,
       count(*) FILTER (status_passes) AS after_status,
       count(*) FILTER (status_passes AND state_passes) AS after_state,
       count(*) FILTER (status_passes AND state_passes AND category_passes) AS after_category
FROM filtros
LEFT JOIN selection_tests ON selection_tests.filter_id = id_filtro
GROUP BY id_filtro

-- Uses: sales_model, status_readings
-- Every line under every saved selection, with the outcome of the three filters.
SELECT id_filtro AS filter_id, order_id, ordered_at, stripped AS status, state, category, product_name, line_revenue,
       CASE WHEN situacoes IS NULL THEN stripped IS NOT NULL
            ELSE len(situacoes) = 0 OR list_contains(situacoes, stripped) END AS status_passes,
       coalesce(len(estados), 0) = 0 OR list_contains(estados, state) AS state_passes,
       coalesce(len(categorias), 0) = 0 OR list_contains(categorias, category) AS category_passes
FROM filtros, sales_model
LEFT JOIN status_readings ON raw_text = sales_model.status

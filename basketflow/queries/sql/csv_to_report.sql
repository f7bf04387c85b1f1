-- The ingested tables come first, and so take the place of the delivered ones in all that follows.
-- Uses: ingested/clientes, ingested/pedidos, ingested/produtos, ingested/itens_pedido
-- Uses: orphan_audit, sales_model, stream_monthly_trend, cross_sell_matrix, completeness_profile
WITH kpis AS (
    SELECT count(DISTINCT order_id)::DOUBLE AS order_count, coalesce(sum(line_revenue), 0)::DOUBLE AS revenue,
           revenue / greatest(order_count, 1) AS average_ticket, count(*) / greatest(order_count, 1) AS items_per_basket
    FROM sales_model
    WHERE status IS NOT NULL
)
SELECT 'kpi' AS section, label, NULL::VARCHAR AS partner, value FROM kpis UNPIVOT (value FOR label IN (COLUMNS(*)))
UNION ALL SELECT 'orphans', relation, NULL, orphan_count FROM orphan_audit
UNION ALL SELECT 'trend', strftime(month, '%Y-%m'), NULL, revenue FROM stream_monthly_trend
UNION ALL SELECT 'rule', antecedent, consequent, confidence_pct FROM cross_sell_matrix
UNION ALL SELECT 'completeness', table_name, NULL, fill_pct FROM completeness_profile

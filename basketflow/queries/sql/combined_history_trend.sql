-- Uses: dated_sales, conform_columns
WITH lines AS (
    SELECT month, order_id, line_revenue::DOUBLE AS amount, false AS is_legacy FROM dated_sales
    UNION ALL
    SELECT date_trunc('month', ordered_at)::DATE, order_id,
           CASE WHEN NOT isnan(line_revenue) THEN line_revenue ELSE 0 END, true
    FROM conform_columns ANTI JOIN pedidos ON id_pedido = order_id
    WHERE status IS NOT NULL AND order_id IS NOT NULL AND ordered_at IS NOT NULL
)
SELECT month, fsum(amount) AS revenue, count(DISTINCT order_id) AS order_count,
       count(DISTINCT order_id) FILTER (is_legacy) AS legacy_order_count
FROM lines
GROUP BY month

-- Uses: silver_orders, stream_orders_upsert
SELECT *, 'kept' AS action FROM silver_orders ANTI JOIN stream_orders_upsert USING (order_id)
UNION ALL
SELECT order_id, customer_id, ordered_at, order_total, status,
       CASE WHEN order_id IN (SELECT id_pedido FROM pedidos) THEN 'updated' ELSE 'inserted' END
FROM stream_orders_upsert

-- Uses: status_readings
WITH versions AS (
    SELECT id_pedido AS order_id, alterado_em AS valid_from, stripped AS status
    FROM pedidos_reenvio
    LEFT JOIN status_readings ON raw_text = pedidos_reenvio.status
    WHERE id_pedido IS NOT NULL AND alterado_em IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_pedido, alterado_em ORDER BY id_envio DESC) = 1
), changes AS (
    SELECT * FROM versions
    WINDOW in_time AS (PARTITION BY order_id ORDER BY valid_from)
    QUALIFY row_number() OVER in_time = 1 OR status IS DISTINCT FROM lag(status) OVER in_time
)
SELECT order_id, valid_from, lead(valid_from) OVER (PARTITION BY order_id ORDER BY valid_from) AS valid_to, status
FROM changes

-- Uses: stream_clean_order_feed
SELECT order_id, customer_id, ordered_at, order_total, status, changed_at, message_id
FROM stream_clean_order_feed
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC NULLS LAST, message_id DESC) = 1

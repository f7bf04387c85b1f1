-- Uses: selection_totals
SELECT filter_id, order_count, line_count, amount::DOUBLE AS revenue,
       coalesce(revenue / nullif(order_count, 0), 0) AS average_ticket,
       coalesce(line_count / nullif(order_count, 0), 0) AS items_per_basket
FROM selection_totals

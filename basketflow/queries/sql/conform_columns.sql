-- Uses: date_readings, number_readings
SELECT id_pedido AS order_id, id_cliente AS customer_id, d.moment AS ordered_at, situacao AS status, uf AS state,
       produto AS product_name, segmento AS category, t.amount AS order_total, receita_linha AS line_revenue
FROM vendas_legado
LEFT JOIN date_readings d ON d.raw_text = data_compra
LEFT JOIN number_readings t ON t.raw_text = valor_total

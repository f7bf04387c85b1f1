-- Uses: cart_contents, cart_suggestions
SELECT cart_id, count(product_name)::INT AS cart_size, consequent, confidence_pct
FROM (SELECT DISTINCT id_carrinho AS cart_id FROM itens_carrinho)
LEFT JOIN cart_contents USING (cart_id)
LEFT JOIN (SELECT * FROM cart_suggestions WHERE rank = 1) USING (cart_id)
GROUP BY ALL

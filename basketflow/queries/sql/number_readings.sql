-- Every readable number text in the exports, as an amount of money and as a quantity.
WITH texts AS (
    SELECT valor_total AS raw_text FROM pedidos
    UNION SELECT preco FROM produtos
    UNION SELECT preco_unitario FROM itens_pedido
    UNION SELECT quantidade FROM itens_pedido
    UNION SELECT valor_total FROM pedidos_reenvio
    UNION SELECT valor_total FROM vendas_legado
), numbers AS (
    SELECT raw_text, regexp_extract(raw_text, '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v]*$', 1) AS number
    FROM texts
)
SELECT raw_text, try_cast(number AS DECIMAL(18, 4)) AS amount, try_cast(number AS DECIMAL(12, 3)) AS quantity
FROM numbers
WHERE number <> ''

-- Every date text in the exports with the moment it stands for, or null.
WITH texts AS (
    SELECT data_pedido AS raw_text FROM pedidos
    UNION SELECT data_cadastro FROM clientes
    UNION SELECT data_pedido FROM pedidos_reenvio
    UNION SELECT data_compra FROM vendas_legado
), parts AS (
    SELECT raw_text,
           regexp_extract(trim(raw_text, ' '), '^[^ T]*') AS day_text,
           regexp_replace(trim(raw_text, ' '), '^[^ T]*', '') AS time_text
    FROM texts
), read AS (
    SELECT raw_text,
           CASE WHEN regexp_full_match(day_text, '\d\d?/\d\d?/\d{4}')
                    THEN coalesce(try_strptime(day_text, '%m/%d/%Y'), try_strptime(day_text, '%d/%m/%Y'))
                WHEN regexp_full_match(day_text, '\d{4}-\d\d?-\d\d?') THEN try_strptime(day_text, '%Y-%m-%d')
                WHEN regexp_full_match(day_text, '\d{4}/\d\d?/\d\d?') THEN try_strptime(day_text, '%Y/%m/%d')
           END::DATE AS day,
           CASE WHEN time_text = '' THEN TIME '00:00:00'
                WHEN regexp_full_match(time_text, ' ([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?')
                  OR regexp_full_match(time_text, 'T([01]?\d|2[0-3]):[0-5]\d:[0-5]\d') AND contains(day_text, '-')
                    THEN try_cast(time_text[2:] AS TIME)
           END AS time_of_day
    FROM parts
)
SELECT raw_text, CASE WHEN year(day) > 0 THEN day + time_of_day END AS moment FROM read

-- Every status text with the Unicode white space stripped from its ends.
SELECT status AS raw_text, regexp_replace(status, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS stripped
FROM (SELECT status FROM pedidos UNION SELECT status FROM pedidos_reenvio)

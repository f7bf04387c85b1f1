-- Uses: text_repairs
WITH cells AS (
    SELECT 'nome_produto' AS column_name, nome_produto AS raw_text FROM produtos
    UNION ALL SELECT 'categoria', categoria FROM produtos
), changed AS (
    SELECT column_name, raw_text, repaired_text, count(*) AS row_count,
           [unicode(letter) FOR letter IN string_split(raw_text, '')] AS code_points
    FROM cells
    JOIN text_repairs USING (raw_text)
    WHERE repaired_text <> raw_text
    GROUP BY column_name, raw_text, repaired_text
), as_bytes AS (
    SELECT *, unhex(array_to_string([printf('%02x', code % 256) FOR code IN code_points], '')) AS bytes FROM changed
)
SELECT column_name, raw_text, repaired_text,
       CASE WHEN list_max(code_points) < 256 THEN try(decode(bytes)) END AS decoded_text,
       repaired_text IS NOT DISTINCT FROM decoded_text AS restored, row_count
FROM as_bytes

-- Uses: selection_totals
WITH fractions AS (
    SELECT filter_id, order_count, unnest(['revenue', 'ticket', 'items']) AS figure,
           unnest([amount * 10000000, amount * 10000000, line_count * 10000000])::HUGEINT AS part,
           unnest([1, greatest(order_count, 1), greatest(order_count, 1)]) * 100000 AS whole
    FROM selection_totals
), texts AS (
    SELECT *, abs(part) // whole AS floored,
           (floored + (2 * (abs(part) % whole) + floored % 2 > whole)::INT)::BIGINT AS cents,
           'R$ ' || CASE WHEN part < 0 AND cents > 0 THEN '-' ELSE '' END
               || replace(format('{:,}', cents // 100), ',', '.') || printf(',%02d', cents % 100) AS money
    FROM fractions
)
SELECT filter_id, replace(format('{:,}', order_count), ',', '.') AS orders_text,
       max(money) FILTER (figure = 'revenue') AS revenue_text,
       max(money) FILTER (figure = 'ticket') AS ticket_text,
       max(printf('%d.%02d', cents // 100, cents % 100)) FILTER (figure = 'items') AS items_text
FROM texts
GROUP BY filter_id, order_count

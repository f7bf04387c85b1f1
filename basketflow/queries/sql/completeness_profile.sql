-- Uses: silver_cells
WITH counted AS (
    SELECT table_name, count(*) AS cells, count(cell) AS filled, count(DISTINCT column_name) AS width,
           filled * 10000 // cells AS floored,
           floored + (2 * (filled * 10000 % cells) + floored % 2 > cells)::INT AS hundredths
    FROM silver_cells
    GROUP BY table_name
)
SELECT table_name, cells // width AS row_count, cells - filled AS null_cells,
       100 - (cells - filled) / cells * 100 AS fill_pct,
       printf('%d.%02d%%', hundredths // 100, hundredths % 100) AS fill_text
FROM counted

-- Uses: sales_model
WITH totals AS (
    SELECT product_name, sum(line_revenue) AS amount, count(DISTINCT order_id) AS order_count
    FROM sales_model
    WHERE status IS NOT NULL AND product_name IS NOT NULL
    GROUP BY product_name
)
SELECT product_name, amount::DOUBLE AS revenue, order_count, row_number() OVER best_first AS rank,
       (sum(amount) OVER best_first)::DOUBLE / nullif(sum(amount) OVER (), 0)::DOUBLE * 100 AS cumulative_pct
FROM totals
WINDOW best_first AS (ORDER BY amount DESC, product_name)

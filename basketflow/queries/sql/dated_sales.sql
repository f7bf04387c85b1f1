-- Uses: sales_model
SELECT *, date_trunc('month', ordered_at)::DATE AS month
FROM sales_model
WHERE status IS NOT NULL AND ordered_at IS NOT NULL

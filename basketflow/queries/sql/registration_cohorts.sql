-- Uses: silver_customers, dated_sales
WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort) AS cohort_size
    FROM (
        SELECT customer_id, date_trunc('month', min(registered_at))::DATE AS cohort
        FROM silver_customers
        WHERE customer_id IS NOT NULL AND registered_at IS NOT NULL
        GROUP BY customer_id
    )
)
SELECT cohort, date_diff('month', cohort, month)::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size * 100 AS active_pct,
       sum(line_revenue)::DOUBLE AS revenue
FROM dated_sales
JOIN cohorts USING (customer_id)
GROUP BY cohort, months_since, cohort_size

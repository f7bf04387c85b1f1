-- Uses: dated_sales
WITH grid AS (
    SELECT category, month::DATE AS month
    FROM (SELECT DISTINCT category FROM dated_sales),
         (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM dated_sales)
), filled AS (
    SELECT g.category, g.month, coalesce(sum(line_revenue), 0)::DOUBLE AS revenue,
           count(DISTINCT order_id) AS order_count
    FROM grid g
    LEFT JOIN dated_sales s ON s.category IS NOT DISTINCT FROM g.category AND s.month = g.month
    GROUP BY ALL
)
SELECT *, (revenue / nullif(lag(revenue, 1) OVER in_time, 0) - 1) * 100 AS month_growth_pct,
       (revenue / nullif(lag(revenue, 12) OVER in_time, 0) - 1) * 100 AS year_growth_pct
FROM filled
WINDOW in_time AS (PARTITION BY category ORDER BY month)

-- Uses: dated_sales
SELECT month, sum(line_revenue)::DOUBLE AS revenue, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       revenue / order_count AS average_ticket
FROM dated_sales
GROUP BY month

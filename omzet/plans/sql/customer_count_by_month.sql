-- Exact distinct ordering customers per month (the estimate's target).
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start,
       COUNT(DISTINCT rtrim(customer_id)) AS customer_count
FROM order_headers WHERE order_date IS NOT NULL GROUP BY 1

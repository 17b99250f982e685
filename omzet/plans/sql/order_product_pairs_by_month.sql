-- Exact distinct order and product pairs per month (the estimate's target).
SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month_start,
       COUNT(DISTINCT (d.order_id, d.product_id)) FILTER (WHERE d.order_id IS NOT NULL) AS order_product_pairs
FROM order_headers o LEFT JOIN order_details d ON o.order_id = d.order_id
WHERE o.order_date IS NOT NULL GROUP BY 1

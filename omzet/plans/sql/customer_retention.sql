-- Customers of each cohort who ordered so many months after their first order.
WITH active AS (
    SELECT DISTINCT rtrim(customer_id) AS customer, date_trunc('month', order_date) AS month
    FROM order_headers WHERE customer_id IS NOT NULL AND order_date <> DATE '1900-01-01'
), cohorts AS (
    SELECT customer, MIN(month) AS cohort_month FROM active GROUP BY customer
)
SELECT cohort_month, date_diff('month', cohort_month, month) AS months_since, COUNT(*) AS n_customers,
       COUNT(*)::DOUBLE / MAX(won) AS share
FROM active JOIN cohorts USING (customer)
JOIN (SELECT cohort_month, COUNT(*) AS won FROM cohorts GROUP BY cohort_month) USING (cohort_month)
GROUP BY cohort_month, date_diff('month', cohort_month, month)

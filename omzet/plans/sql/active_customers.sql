-- Customers of 'USA' with orders, and their all-time order count.
WITH cu AS (SELECT rtrim(customer_id) AS customer_id, company_name, country FROM customers), oc AS (SELECT rtrim(customer_id) AS customer_id, COUNT(*) AS jumlah_transaksi FROM order_headers WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT cu.customer_id, cu.company_name, oc.jumlah_transaksi FROM cu JOIN oc ON cu.customer_id = oc.customer_id
WHERE cu.country = 'USA'

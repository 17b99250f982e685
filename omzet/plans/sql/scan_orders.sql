-- Order headers with the reporting columns.
SELECT order_id, rtrim(customer_id) AS customer_id, order_date FROM order_headers

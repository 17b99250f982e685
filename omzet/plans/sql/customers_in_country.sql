-- Registered customers of the country 'USA'.
WITH cu AS (SELECT rtrim(customer_id) AS customer_id, company_name, country FROM customers)
SELECT customer_id, company_name, country FROM cu WHERE country = 'USA'

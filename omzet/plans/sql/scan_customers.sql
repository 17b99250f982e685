-- Customer register: id, name, country.
SELECT rtrim(customer_id) AS customer_id, company_name, country FROM customers

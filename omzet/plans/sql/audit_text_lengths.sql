-- Names longer than 40 characters after trailing blanks.
SELECT 'customers' AS table_name, 'company_name' AS column_name,
       COUNT(*) FILTER (WHERE length(rtrim(company_name)) > 40) AS n_too_long FROM customers
UNION ALL SELECT 'suppliers', 'company_name', COUNT(*) FILTER (WHERE length(rtrim(company_name)) > 40) FROM suppliers
UNION ALL SELECT 'products', 'product_name', COUNT(*) FILTER (WHERE length(rtrim(product_name)) > 40) FROM products

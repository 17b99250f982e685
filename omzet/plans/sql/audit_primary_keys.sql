-- Null or repeated primary key values of every table.
SELECT * FROM (
  SELECT 'customers' AS table_name, rtrim(customer_id) AS key, COUNT(*) AS n_rows FROM customers GROUP BY 2
  UNION ALL SELECT 'suppliers', CAST(supplier_id AS VARCHAR), COUNT(*) FROM suppliers GROUP BY 2
  UNION ALL SELECT 'products', CAST(product_id AS VARCHAR), COUNT(*) FROM products GROUP BY 2
  UNION ALL SELECT 'order_headers', CAST(order_id AS VARCHAR), COUNT(*) FROM order_headers GROUP BY 2
  UNION ALL SELECT 'order_details', CAST(order_id AS VARCHAR) || ',' || CAST(product_id AS VARCHAR), COUNT(*)
            FROM order_details GROUP BY 2
) WHERE key IS NULL OR n_rows > 1

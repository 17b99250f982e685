-- Rejected rows by table, key and reason. Of the rows that share a key and break nothing else, one is accepted.
WITH s AS (
    SELECT supplier_id, CASE WHEN length(rtrim(company_name)) > 40 THEN 'length' END AS reason FROM suppliers
), c AS (
    SELECT rtrim(customer_id) AS customer_id, CASE WHEN length(rtrim(company_name)) > 40 THEN 'length' END AS reason
    FROM customers
), p AS (
    SELECT product_id, CASE WHEN length(rtrim(product_name)) > 40 THEN 'length'
        WHEN supplier_id IS NOT NULL AND NOT EXISTS
            (SELECT 1 FROM s WHERE s.supplier_id = products.supplier_id AND reason IS NULL) THEN 'reference' END AS reason
    FROM products
), o AS (
    SELECT order_id, CASE WHEN customer_id IS NOT NULL AND NOT EXISTS
            (SELECT 1 FROM c WHERE c.customer_id = rtrim(order_headers.customer_id) AND reason IS NULL)
        THEN 'reference' END AS reason
    FROM order_headers
), d AS (
    SELECT order_id, product_id, CASE
        WHEN order_id IS NOT NULL AND NOT EXISTS
            (SELECT 1 FROM o WHERE o.order_id = order_details.order_id AND reason IS NULL) THEN 'reference'
        WHEN product_id IS NOT NULL AND NOT EXISTS
            (SELECT 1 FROM p WHERE p.product_id = order_details.product_id AND reason IS NULL) THEN 'reference'
        END AS reason
    FROM order_details
), checked AS (
    SELECT 'suppliers' AS table_name, CAST(supplier_id AS VARCHAR) AS key, reason FROM s
    UNION ALL SELECT 'customers', customer_id, reason FROM c
    UNION ALL SELECT 'products', CAST(product_id AS VARCHAR), reason FROM p
    UNION ALL SELECT 'order_headers', CAST(order_id AS VARCHAR), reason FROM o
    UNION ALL SELECT 'order_details', concat_ws(',', order_id, product_id), reason FROM d
)
SELECT table_name, key, coalesce(reason, 'repeated_key') AS reason,
       COUNT(*) - CASE WHEN reason IS NULL THEN 1 ELSE 0 END AS n_rejected
FROM checked GROUP BY table_name, key, reason
HAVING reason IS NOT NULL OR COUNT(*) > 1

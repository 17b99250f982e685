-- References without a parent, per declared reference.
SELECT 'products' AS table_name, 'supplier_id' AS column_name,
       (SELECT COUNT(*) FROM products p WHERE supplier_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM suppliers s WHERE s.supplier_id = p.supplier_id)) AS n_orphans
UNION ALL SELECT 'order_headers', 'customer_id',
       (SELECT COUNT(*) FROM order_headers o WHERE customer_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM customers c WHERE rtrim(c.customer_id) = rtrim(o.customer_id)))
UNION ALL SELECT 'order_details', 'order_id',
       (SELECT COUNT(*) FROM order_details d
          WHERE NOT EXISTS (SELECT 1 FROM order_headers o WHERE o.order_id = d.order_id))
UNION ALL SELECT 'order_details', 'product_id',
       (SELECT COUNT(*) FROM order_details d
          WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = d.product_id))

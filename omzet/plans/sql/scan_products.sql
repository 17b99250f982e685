-- Catalogue: id, name, supplier, catalogue price.
SELECT product_id, product_name, supplier_id, unit_price FROM products

-- Supplier register: id, name.
SELECT supplier_id, company_name FROM suppliers

-- Order lines with their declared columns.
SELECT order_id, product_id, unit_price, quantity, discount FROM order_details

-- Every line's quantity doubled.
SELECT order_id, product_id, quantity, quantity * 2 AS doubled FROM order_details

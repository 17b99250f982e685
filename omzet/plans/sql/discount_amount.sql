-- Ten percent of every line's unit price.
SELECT order_id, product_id, unit_price, CAST(unit_price AS DOUBLE) * 0.1 AS discount_amount FROM order_details

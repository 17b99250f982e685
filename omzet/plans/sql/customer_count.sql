-- Distinct ordering customers for 1997-01-01 to 1997-01-31.
WITH o AS (SELECT order_id, rtrim(customer_id) AS customer_id, order_date FROM order_headers),
l AS (SELECT order_id, product_id, quantity,
        CAST(unit_price AS DOUBLE) * CAST(quantity AS DOUBLE) * (1.0 - CAST(discount AS DOUBLE)) AS amount
      FROM order_details),
po AS (SELECT * FROM o WHERE order_date BETWEEN DATE '1997-01-01' AND DATE '1997-01-31'),
pl AS (SELECT po.order_id, po.customer_id, l.product_id, l.quantity, l.amount FROM po JOIN l ON po.order_id = l.order_id)
SELECT DATE '1997-01-01' AS start_date, DATE '1997-01-31' AS end_date, COUNT(DISTINCT customer_id) AS customer_count FROM po

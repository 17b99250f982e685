-- Revenue of orders in the ISO week and calendar year of anchor 1997-01-05.
SELECT 'mingguan' AS type, DATE '1997-01-05' AS anchor_date,
       COALESCE(SUM(CAST(d.unit_price AS DOUBLE) * CAST(d.quantity AS DOUBLE) * (1.0 - CAST(d.discount AS DOUBLE))), 0) AS total
FROM order_headers o JOIN order_details d ON o.order_id = d.order_id
WHERE weekofyear(o.order_date) = weekofyear(DATE '1997-01-05') AND year(o.order_date) = 1997

-- The five products that share the largest part of each product's orders.
WITH baskets AS (
    SELECT DISTINCT order_id, product_id FROM order_details
    WHERE order_id IN (SELECT order_id FROM order_headers) AND product_id IN (SELECT product_id FROM products)
), sold AS (
    SELECT product_id, COUNT(*) AS n FROM baskets GROUP BY product_id
), pairs AS (
    SELECT a.product_id, b.product_id AS companion_id, COUNT(*) AS n_orders
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id
), ranked AS (
    SELECT p.*, n_orders::DOUBLE / (a.n + b.n - n_orders) AS share,
           ROW_NUMBER() OVER (PARTITION BY p.product_id
                              ORDER BY n_orders::DOUBLE / (a.n + b.n - n_orders) DESC, companion_id) AS rank
    FROM pairs p JOIN sold a ON a.product_id = p.product_id JOIN sold b ON b.product_id = companion_id
)
SELECT r.product_id, r.rank, companion_id, names.name AS companion_name, n_orders, share
FROM ranked r
JOIN (SELECT product_id, MIN(product_name) AS name FROM products GROUP BY product_id) names
  ON names.product_id = companion_id
WHERE r.rank <= 5

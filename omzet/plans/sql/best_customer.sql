-- Top-spending registered customer of 1997-01-01 to 1997-01-31.
WITH o AS (SELECT order_id, rtrim(customer_id) AS customer_id, order_date FROM order_headers),
l AS (SELECT order_id, product_id, quantity,
        CAST(unit_price AS DOUBLE) * CAST(quantity AS DOUBLE) * (1.0 - CAST(discount AS DOUBLE)) AS amount
      FROM order_details),
periods AS (SELECT DATE '1997-01-01' AS start_date, DATE '1997-01-31' AS end_date),
dp AS (SELECT DISTINCT start_date, end_date FROM periods WHERE start_date IS NOT NULL AND end_date IS NOT NULL),
po AS (SELECT dp.start_date, dp.end_date, o.order_id, o.customer_id FROM dp JOIN o ON o.order_date BETWEEN dp.start_date AND dp.end_date),
pl AS (SELECT po.start_date, po.end_date, po.order_id, po.customer_id, l.product_id, l.quantity, l.amount
       FROM po JOIN l ON po.order_id = l.order_id),
m_orders AS (SELECT start_date, end_date, COUNT(*) AS order_count, COUNT(DISTINCT customer_id) AS customer_count
             FROM po GROUP BY start_date, end_date),
m_lines AS (SELECT start_date, end_date, SUM(amount) AS revenue, SUM(quantity) AS units,
                   COUNT(DISTINCT (order_id, product_id)) AS pairs, COUNT(DISTINCT customer_id) AS buyers
            FROM pl GROUP BY start_date, end_date),
per_order AS (SELECT start_date, end_date, order_id, SUM(amount) AS rev, COUNT(amount) AS n_priced, COUNT(*) AS n_lines
              FROM pl GROUP BY start_date, end_date, order_id),
m_means AS (SELECT start_date, end_date,
                   SUM(rev) / NULLIF(COUNT(*) FILTER (WHERE n_priced > 0), 0) AS mrpo,
                   round_even(AVG(n_lines), 0) AS mlpo
            FROM per_order GROUP BY start_date, end_date),
bp AS (SELECT start_date, end_date, product_id, product_name, unit_price FROM (
         SELECT pl.start_date, pl.end_date, pr.product_id, pr.product_name, pr.unit_price,
                row_number() OVER (PARTITION BY pl.start_date, pl.end_date
                                   ORDER BY SUM(pl.quantity) DESC NULLS FIRST, pr.product_id) AS rn
         FROM pl JOIN products pr ON pl.product_id = pr.product_id
         GROUP BY pl.start_date, pl.end_date, pr.product_id, pr.product_name, pr.unit_price) WHERE rn = 1),
bc AS (SELECT start_date, end_date, customer_id, company_name, total_spending FROM (
         SELECT pl.start_date, pl.end_date, c.customer_id, c.company_name, SUM(pl.amount) AS total_spending,
                row_number() OVER (PARTITION BY pl.start_date, pl.end_date
                                   ORDER BY SUM(pl.amount) DESC NULLS FIRST, c.customer_id) AS rn
         FROM pl JOIN (SELECT rtrim(customer_id) AS customer_id, company_name FROM customers) c
              ON pl.customer_id = c.customer_id
         GROUP BY pl.start_date, pl.end_date, c.customer_id, c.company_name) WHERE rn = 1),
m AS (SELECT dp.start_date, dp.end_date,
             COALESCE(ml.revenue, 0) AS total_revenue,
             COALESCE(mo.order_count, 0) AS order_count,
             COALESCE(mo.customer_count, 0) AS customer_count,
             COALESCE(ml.pairs, 0) AS order_product_pairs,
             CAST(COALESCE(ml.units, 0) AS BIGINT) AS units_sold,
             COALESCE(mm.mrpo, 0) AS mean_revenue_per_order,
             COALESCE(CAST(mm.mlpo AS BIGINT), 0) AS mean_lines_per_order,
             COALESCE(CAST(round_even(mo.order_count / NULLIF(mo.customer_count, 0), 0) AS BIGINT), 0) AS mean_orders_per_customer,
             COALESCE(ml.revenue / NULLIF(ml.buyers, 0), 0) AS mean_revenue_per_customer,
             bp.product_name AS best_sold_product, bc.company_name AS best_customer
      FROM dp LEFT JOIN m_orders mo ON mo.start_date = dp.start_date AND mo.end_date = dp.end_date
              LEFT JOIN m_lines ml ON ml.start_date = dp.start_date AND ml.end_date = dp.end_date
              LEFT JOIN m_means mm ON mm.start_date = dp.start_date AND mm.end_date = dp.end_date
              LEFT JOIN bp ON bp.start_date = dp.start_date AND bp.end_date = dp.end_date
              LEFT JOIN bc ON bc.start_date = dp.start_date AND bc.end_date = dp.end_date)
SELECT customer_id, company_name, total_spending FROM bc

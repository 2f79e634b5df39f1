WITH stg_customers AS (
    SELECT customer_id, first_name, last_name, first_name || ' ' || last_name AS full_name, email, created_at, status FROM raw_customers WHERE customer_id IS NOT NULL
),
stg_orders AS (
    SELECT order_id, customer_id, product_id, CAST(amount_cents * 0.01 AS DECIMAL(18,2)) AS amount_dollars, status, ordered_at FROM raw_orders WHERE order_id IS NOT NULL AND status IN ('pending', 'completed', 'cancelled')
),
stg_products AS (
    SELECT product_id, product_name, category, CAST(price_cents * 0.01 AS DECIMAL(18,2)) AS price_dollars, is_active FROM raw_products WHERE product_id IS NOT NULL AND is_active = true
),
stg_product2 AS (
    SELECT product_id, product_name, category, CASE WHEN is_dollar = true THEN CAST(price AS DECIMAL(18,2)) ELSE CAST(price * 0.01 AS DECIMAL(18,2)) END AS price_dollars, is_active FROM raw_products2 WHERE product_id IS NOT NULL AND is_active = true
),
stg_customer_profile_history AS (
    SELECT customer_id, full_name, email, status, updated_at FROM raw_customer_profile_history WHERE customer_id IS NOT NULL AND updated_at IS NOT NULL
),
stg_customer_snapshot_source AS (
    SELECT customer_id, full_name, email, status, updated_at, snapshot_at FROM raw_customer_snapshot WHERE customer_id IS NOT NULL AND updated_at IS NOT NULL
),
fct_orders AS (
    SELECT o.order_id, o.customer_id, c.full_name, o.amount_dollars, o.status, o.ordered_at FROM stg_orders o LEFT JOIN stg_customers c ON o.customer_id = c.customer_id
),
dim_customers AS (
    SELECT c.customer_id, c.full_name, c.email, c.status, coalesce(m.n, 0) AS total_orders, coalesce(m.s, 0) AS total_spent FROM stg_customers c LEFT JOIN (SELECT customer_id, count(*) AS n, sum(amount_dollars) AS s FROM stg_orders GROUP BY 1) m ON c.customer_id = m.customer_id
),
scd2_hashed AS (
    SELECT *, md5(coalesce(full_name, '__dbt_null__') || '||' || coalesce(email, '__dbt_null__') || '||' || coalesce(status, '__dbt_null__')) AS h FROM stg_customer_profile_history
),
scd2_linked AS (
    SELECT *, lag(h) OVER w AS prev_h, lead(updated_at) OVER w AS nxt FROM scd2_hashed WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at ASC NULLS LAST, h)
),
dim_customer_profile_scd2 AS (
    SELECT customer_id, full_name, email, status, updated_at, updated_at AS dbt_valid_from, coalesce(nxt, TIMESTAMP '9999-12-31 23:59:59') AS dbt_valid_to, nxt IS NULL AS is_current FROM scd2_linked WHERE prev_h IS NULL OR prev_h <> h
)
SELECT 'not_null__raw_customers__customer_id' AS check_name, 'raw_customers' AS table_name, 'customer_id' AS column_name, CASE WHEN (SELECT count(*) FROM raw_customers WHERE customer_id IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status, (SELECT count(*) FROM raw_customers WHERE customer_id IS NULL) AS failures
UNION ALL
SELECT 'not_null__raw_customers__email' AS check_name, 'raw_customers' AS table_name, 'email' AS column_name, CASE WHEN (SELECT count(*) FROM raw_customers WHERE email IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status, (SELECT count(*) FROM raw_customers WHERE email IS NULL) AS failures
UNION ALL
SELECT 'unique__raw_customers__customer_id' AS check_name, 'raw_customers' AS table_name, 'customer_id' AS column_name, CASE WHEN (SELECT count(*) FROM (SELECT customer_id FROM raw_customers WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) = 0 THEN 'pass' ELSE 'fail' END AS status, (SELECT count(*) FROM (SELECT customer_id FROM raw_customers WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'not_null__raw_orders__order_id' AS check_name, 'raw_orders' AS table_name, 'order_id' AS column_name, CASE WHEN (SELECT count(*) FROM raw_orders WHERE order_id IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status, (SELECT count(*) FROM raw_orders WHERE order_id IS NULL) AS failures
UNION ALL
SELECT 'not_null__raw_orders__customer_id' AS check_name, 'raw_orders' AS table_name, 'customer_id' AS column_name, CASE WHEN (SELECT count(*) FROM raw_orders WHERE customer_id IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status, (SELECT count(*) FROM raw_orders WHERE customer_id IS NULL) AS failures
UNION ALL
SELECT 'not_null__raw_orders__amount_cents' AS check_name, 'raw_orders' AS table_name, 'amount_cents' AS column_name, CASE WHEN (SELECT count(*) FROM raw_orders WHERE amount_cents IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status, (SELECT count(*) FROM raw_orders WHERE amount_cents IS NULL) AS failures
UNION ALL
SELECT 'unique__raw_orders__order_id' AS check_name, 'raw_orders' AS table_name, 'order_id' AS column_name, CASE WHEN (SELECT count(*) FROM (SELECT order_id FROM raw_orders WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) = 0 THEN 'pass' ELSE 'fail' END AS status, (SELECT count(*) FROM (SELECT order_id FROM raw_orders WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'not_null__raw_products__product_id' AS check_name, 'raw_products' AS table_name, 'product_id' AS column_name, CASE WHEN (SELECT count(*) FROM raw_products WHERE product_id IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status, (SELECT count(*) FROM raw_products WHERE product_id IS NULL) AS failures
UNION ALL
SELECT 'unique__raw_products__product_id' AS check_name, 'raw_products' AS table_name, 'product_id' AS column_name, CASE WHEN (SELECT count(*) FROM (SELECT product_id FROM raw_products WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) = 0 THEN 'pass' ELSE 'fail' END AS status, (SELECT count(*) FROM (SELECT product_id FROM raw_products WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'not_null__raw_products2__product_id' AS check_name, 'raw_products2' AS table_name, 'product_id' AS column_name, CASE WHEN (SELECT count(*) FROM raw_products2 WHERE product_id IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status, (SELECT count(*) FROM raw_products2 WHERE product_id IS NULL) AS failures
UNION ALL
SELECT 'not_null__raw_products2__is_dollar' AS check_name, 'raw_products2' AS table_name, 'is_dollar' AS column_name, CASE WHEN (SELECT count(*) FROM raw_products2 WHERE is_dollar IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status, (SELECT count(*) FROM raw_products2 WHERE is_dollar IS NULL) AS failures
UNION ALL
SELECT 'unique__raw_products2__product_id' AS check_name, 'raw_products2' AS table_name, 'product_id' AS column_name, CASE WHEN (SELECT count(*) FROM (SELECT product_id FROM raw_products2 WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) = 0 THEN 'pass' ELSE 'fail' END AS status, (SELECT count(*) FROM (SELECT product_id FROM raw_products2 WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'not_null__stg_customers__customer_id' AS check_name, 'stg_customers' AS table_name, 'customer_id' AS column_name, CASE WHEN (SELECT count(*) FROM stg_customers WHERE customer_id IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status, (SELECT count(*) FROM stg_customers WHERE customer_id IS NULL) AS failures
UNION ALL
SELECT 'not_null__stg_customers__full_name' AS check_name, 'stg_customers' AS table_name, 'full_name' AS column_name, CASE WHEN (SELECT count(*) FROM stg_customers WHERE full_name IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status, (SELECT count(*) FROM stg_customers WHERE full_name IS NULL) AS failures
UNION ALL
SELECT 'not_null__stg_customers__email' AS check_name, 'stg_customers' AS table_name, 'email' AS column_name, CASE WHEN (SELECT count(*) FROM stg_customers WHERE email IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status, (SELECT count(*) FROM stg_customers WHERE email IS NULL) AS failures
UNION ALL
SELECT 'unique__stg_customers__customer_id' AS check_name, 'stg_customers' AS table_name, 'customer_id' AS column_name, CASE WHEN (SELECT count(*) FROM (SELECT customer_id FROM stg_customers WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) = 0 THEN 'pass' ELSE 'fail' END AS status, (SELECT count(*) FROM (SELECT customer_id FROM stg_customers WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'accepted_values__stg_customers__status' AS check_name, 'stg_customers' AS table_name, 'status' AS column_name, CASE WHEN (SELECT count(DISTINCT status) FROM stg_customers WHERE status IS NOT NULL AND status NOT IN ('active', 'inactive')) = 0 THEN 'pass' ELSE 'fail' END AS status, (SELECT count(DISTINCT status) FROM stg_customers WHERE status IS NOT NULL AND status NOT IN ('active', 'inactive')) AS failures
UNION ALL
SELECT 'not_null__stg_orders__order_id' AS check_name, 'stg_orders' AS table_name, 'order_id' AS column_name, CASE WHEN (SELECT count(*) FROM stg_orders WHERE order_id IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status, (SELECT count(*) FROM stg_orders WHERE order_id IS NULL) AS failures
UNION ALL
SELECT 'not_null__stg_orders__customer_id' AS check_name, 'stg_orders' AS table_name, 'customer_id' AS column_name, CASE WHEN (SELECT count(*) FROM stg_orders WHERE customer_id IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status, (SELECT count(*) FROM stg_orders WHERE customer_id IS NULL) AS failures
UNION ALL
SELECT 'not_null__stg_orders__product_id' AS check_name, 'stg_orders' AS table_name, 'product_id' AS column_name, CASE WHEN (SELECT count(*) FROM stg_orders WHERE product_id IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status, (SELECT count(*) FROM stg_orders WHERE product_id IS NULL) AS failures
UNION ALL
SELECT 'not_null__stg_orders__amount_dollars' AS check_name, 'stg_orders' AS table_name, 'amount_dollars' AS column_name, CASE WHEN (SELECT count(*) FROM stg_orders WHERE amount_dollars IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status, (SELECT count(*) FROM stg_orders WHERE amount_dollars IS NULL) AS failures
UNION ALL
SELECT 'not_null__stg_orders__status' AS check_name, 'stg_orders' AS table_name, 'status' AS column_name, CASE WHEN (SELECT count(*) FROM stg_orders WHERE status IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status, (SELECT count(*) FROM stg_orders WHERE status IS NULL) AS failures
UNION ALL
SELECT 'unique__stg_orders__order_id' AS check_name, 'stg_orders' AS table_name, 'order_id' AS column_name, CASE WHEN (SELECT count(*) FROM (SELECT order_id FROM stg_orders WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) = 0 THEN 'pass' ELSE 'fail' END AS status, (SELECT count(*) FROM (SELECT order_id FROM stg_orders WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'accepted_values__stg_orders__status' AS check_name, 'stg_orders' AS table_name, 'status' AS column_name, CASE WHEN (SELECT count(DISTINCT status) FROM stg_orders WHERE status IS NOT NULL AND status NOT IN ('pending', 'completed', 'cancelled')) = 0 THEN 'pass' ELSE 'fail' END AS status, (SELECT count(DISTINCT status) FROM stg_orders WHERE status IS NOT NULL AND status NOT IN ('pending', 'completed', 'cancelled')) AS failures
UNION ALL
SELECT 'relationships__stg_orders__customer_id' AS check_name, 'stg_orders' AS table_name, 'customer_id' AS column_name, CASE WHEN (SELECT count(*) FROM stg_orders x WHERE x.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_customers p WHERE p.customer_id = x.customer_id)) = 0 THEN 'pass' ELSE 'fail' END AS status, (SELECT count(*) FROM stg_orders x WHERE x.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_customers p WHERE p.customer_id = x.customer_id)) AS failures
UNION ALL
SELECT 'not_null__stg_products__product_id' AS check_name, 'stg_products' AS table_name, 'product_id' AS column_name, CASE WHEN (SELECT count(*) FROM stg_products WHERE product_id IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status, (SELECT count(*) FROM stg_products WHERE product_id IS NULL) AS failures
UNION ALL
SELECT 'not_null__stg_products__product_name' AS check_name, 'stg_products' AS table_name, 'product_name' AS column_name, CASE WHEN (SELECT count(*) FROM stg_products WHERE product_name IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status, (SELECT count(*) FROM stg_products WHERE product_name IS NULL) AS failures
UNION ALL
SELECT 'not_null__stg_products__price_dollars' AS check_name, 'stg_products' AS table_name, 'price_dollars' AS column_name, CASE WHEN (SELECT count(*) FROM stg_products WHERE price_dollars IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status, (SELECT count(*) FROM stg_products WHERE price_dollars IS NULL) AS failures
UNION ALL
SELECT 'unique__stg_products__product_id' AS check_name, 'stg_products' AS table_name, 'product_id' AS column_name, CASE WHEN (SELECT count(*) FROM (SELECT product_id FROM stg_products WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) = 0 THEN 'pass' ELSE 'fail' END AS status, (SELECT count(*) FROM (SELECT product_id FROM stg_products WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'not_null__stg_product2__product_id' AS check_name, 'stg_product2' AS table_name, 'product_id' AS column_name, CASE WHEN (SELECT count(*) FROM stg_product2 WHERE product_id IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status, (SELECT count(*) FROM stg_product2 WHERE product_id IS NULL) AS failures
UNION ALL
SELECT 'not_null__stg_product2__product_name' AS check_name, 'stg_product2' AS table_name, 'product_name' AS column_name, CASE WHEN (SELECT count(*) FROM stg_product2 WHERE product_name IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status, (SELECT count(*) FROM stg_product2 WHERE product_name IS NULL) AS failures
UNION ALL
SELECT 'not_null__stg_product2__price' AS check_name, 'stg_product2' AS table_name, 'price' AS column_name, 'error' AS status, CAST(NULL AS BIGINT) AS failures
UNION ALL
SELECT 'not_null__stg_product2__price_dollars' AS check_name, 'stg_product2' AS table_name, 'price_dollars' AS column_name, CASE WHEN (SELECT count(*) FROM stg_product2 WHERE price_dollars IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status, (SELECT count(*) FROM stg_product2 WHERE price_dollars IS NULL) AS failures
UNION ALL
SELECT 'unique__stg_product2__product_id' AS check_name, 'stg_product2' AS table_name, 'product_id' AS column_name, CASE WHEN (SELECT count(*) FROM (SELECT product_id FROM stg_product2 WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) = 0 THEN 'pass' ELSE 'fail' END AS status, (SELECT count(*) FROM (SELECT product_id FROM stg_product2 WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'not_null__stg_customer_profile_history__customer_id' AS check_name, 'stg_customer_profile_history' AS table_name, 'customer_id' AS column_name, CASE WHEN (SELECT count(*) FROM stg_customer_profile_history WHERE customer_id IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status, (SELECT count(*) FROM stg_customer_profile_history WHERE customer_id IS NULL) AS failures
UNION ALL
SELECT 'not_null__stg_customer_profile_history__full_name' AS check_name, 'stg_customer_profile_history' AS table_name, 'full_name' AS column_name, CASE WHEN (SELECT count(*) FROM stg_customer_profile_history WHERE full_name IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status, (SELECT count(*) FROM stg_customer_profile_history WHERE full_name IS NULL) AS failures
UNION ALL
SELECT 'not_null__stg_customer_profile_history__email' AS check_name, 'stg_customer_profile_history' AS table_name, 'email' AS column_name, CASE WHEN (SELECT count(*) FROM stg_customer_profile_history WHERE email IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status, (SELECT count(*) FROM stg_customer_profile_history WHERE email IS NULL) AS failures
UNION ALL
SELECT 'not_null__stg_customer_profile_history__status' AS check_name, 'stg_customer_profile_history' AS table_name, 'status' AS column_name, CASE WHEN (SELECT count(*) FROM stg_customer_profile_history WHERE status IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status, (SELECT count(*) FROM stg_customer_profile_history WHERE status IS NULL) AS failures
UNION ALL
SELECT 'not_null__stg_customer_profile_history__updated_at' AS check_name, 'stg_customer_profile_history' AS table_name, 'updated_at' AS column_name, CASE WHEN (SELECT count(*) FROM stg_customer_profile_history WHERE updated_at IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status, (SELECT count(*) FROM stg_customer_profile_history WHERE updated_at IS NULL) AS failures
UNION ALL
SELECT 'not_null__stg_customer_snapshot_source__customer_id' AS check_name, 'stg_customer_snapshot_source' AS table_name, 'customer_id' AS column_name, CASE WHEN (SELECT count(*) FROM stg_customer_snapshot_source WHERE customer_id IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status, (SELECT count(*) FROM stg_customer_snapshot_source WHERE customer_id IS NULL) AS failures
UNION ALL
SELECT 'not_null__stg_customer_snapshot_source__full_name' AS check_name, 'stg_customer_snapshot_source' AS table_name, 'full_name' AS column_name, CASE WHEN (SELECT count(*) FROM stg_customer_snapshot_source WHERE full_name IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status, (SELECT count(*) FROM stg_customer_snapshot_source WHERE full_name IS NULL) AS failures
UNION ALL
SELECT 'not_null__stg_customer_snapshot_source__email' AS check_name, 'stg_customer_snapshot_source' AS table_name, 'email' AS column_name, CASE WHEN (SELECT count(*) FROM stg_customer_snapshot_source WHERE email IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status, (SELECT count(*) FROM stg_customer_snapshot_source WHERE email IS NULL) AS failures
UNION ALL
SELECT 'not_null__stg_customer_snapshot_source__status' AS check_name, 'stg_customer_snapshot_source' AS table_name, 'status' AS column_name, CASE WHEN (SELECT count(*) FROM stg_customer_snapshot_source WHERE status IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status, (SELECT count(*) FROM stg_customer_snapshot_source WHERE status IS NULL) AS failures
UNION ALL
SELECT 'not_null__stg_customer_snapshot_source__updated_at' AS check_name, 'stg_customer_snapshot_source' AS table_name, 'updated_at' AS column_name, CASE WHEN (SELECT count(*) FROM stg_customer_snapshot_source WHERE updated_at IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status, (SELECT count(*) FROM stg_customer_snapshot_source WHERE updated_at IS NULL) AS failures
UNION ALL
SELECT 'not_null__fct_orders__order_id' AS check_name, 'fct_orders' AS table_name, 'order_id' AS column_name, CASE WHEN (SELECT count(*) FROM fct_orders WHERE order_id IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status, (SELECT count(*) FROM fct_orders WHERE order_id IS NULL) AS failures
UNION ALL
SELECT 'not_null__fct_orders__customer_id' AS check_name, 'fct_orders' AS table_name, 'customer_id' AS column_name, CASE WHEN (SELECT count(*) FROM fct_orders WHERE customer_id IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status, (SELECT count(*) FROM fct_orders WHERE customer_id IS NULL) AS failures
UNION ALL
SELECT 'not_null__fct_orders__amount_dollars' AS check_name, 'fct_orders' AS table_name, 'amount_dollars' AS column_name, CASE WHEN (SELECT count(*) FROM fct_orders WHERE amount_dollars IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status, (SELECT count(*) FROM fct_orders WHERE amount_dollars IS NULL) AS failures
UNION ALL
SELECT 'not_null__fct_orders__status' AS check_name, 'fct_orders' AS table_name, 'status' AS column_name, CASE WHEN (SELECT count(*) FROM fct_orders WHERE status IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status, (SELECT count(*) FROM fct_orders WHERE status IS NULL) AS failures
UNION ALL
SELECT 'not_null__fct_orders__ordered_at' AS check_name, 'fct_orders' AS table_name, 'ordered_at' AS column_name, CASE WHEN (SELECT count(*) FROM fct_orders WHERE ordered_at IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status, (SELECT count(*) FROM fct_orders WHERE ordered_at IS NULL) AS failures
UNION ALL
SELECT 'unique__fct_orders__order_id' AS check_name, 'fct_orders' AS table_name, 'order_id' AS column_name, CASE WHEN (SELECT count(*) FROM (SELECT order_id FROM fct_orders WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) = 0 THEN 'pass' ELSE 'fail' END AS status, (SELECT count(*) FROM (SELECT order_id FROM fct_orders WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'accepted_values__fct_orders__status' AS check_name, 'fct_orders' AS table_name, 'status' AS column_name, CASE WHEN (SELECT count(DISTINCT status) FROM fct_orders WHERE status IS NOT NULL AND status NOT IN ('pending', 'completed', 'cancelled')) = 0 THEN 'pass' ELSE 'fail' END AS status, (SELECT count(DISTINCT status) FROM fct_orders WHERE status IS NOT NULL AND status NOT IN ('pending', 'completed', 'cancelled')) AS failures
UNION ALL
SELECT 'relationships__fct_orders__customer_id' AS check_name, 'fct_orders' AS table_name, 'customer_id' AS column_name, CASE WHEN (SELECT count(*) FROM fct_orders x WHERE x.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customers p WHERE p.customer_id = x.customer_id)) = 0 THEN 'pass' ELSE 'fail' END AS status, (SELECT count(*) FROM fct_orders x WHERE x.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customers p WHERE p.customer_id = x.customer_id)) AS failures
UNION ALL
SELECT 'not_null__dim_customers__customer_id' AS check_name, 'dim_customers' AS table_name, 'customer_id' AS column_name, CASE WHEN (SELECT count(*) FROM dim_customers WHERE customer_id IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status, (SELECT count(*) FROM dim_customers WHERE customer_id IS NULL) AS failures
UNION ALL
SELECT 'not_null__dim_customers__full_name' AS check_name, 'dim_customers' AS table_name, 'full_name' AS column_name, CASE WHEN (SELECT count(*) FROM dim_customers WHERE full_name IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status, (SELECT count(*) FROM dim_customers WHERE full_name IS NULL) AS failures
UNION ALL
SELECT 'not_null__dim_customers__email' AS check_name, 'dim_customers' AS table_name, 'email' AS column_name, CASE WHEN (SELECT count(*) FROM dim_customers WHERE email IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status, (SELECT count(*) FROM dim_customers WHERE email IS NULL) AS failures
UNION ALL
SELECT 'not_null__dim_customers__total_orders' AS check_name, 'dim_customers' AS table_name, 'total_orders' AS column_name, CASE WHEN (SELECT count(*) FROM dim_customers WHERE total_orders IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status, (SELECT count(*) FROM dim_customers WHERE total_orders IS NULL) AS failures
UNION ALL
SELECT 'not_null__dim_customers__total_spent' AS check_name, 'dim_customers' AS table_name, 'total_spent' AS column_name, CASE WHEN (SELECT count(*) FROM dim_customers WHERE total_spent IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status, (SELECT count(*) FROM dim_customers WHERE total_spent IS NULL) AS failures
UNION ALL
SELECT 'unique__dim_customers__customer_id' AS check_name, 'dim_customers' AS table_name, 'customer_id' AS column_name, CASE WHEN (SELECT count(*) FROM (SELECT customer_id FROM dim_customers WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) = 0 THEN 'pass' ELSE 'fail' END AS status, (SELECT count(*) FROM (SELECT customer_id FROM dim_customers WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'not_null__dim_customer_profile_scd2__customer_id' AS check_name, 'dim_customer_profile_scd2' AS table_name, 'customer_id' AS column_name, CASE WHEN (SELECT count(*) FROM dim_customer_profile_scd2 WHERE customer_id IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status, (SELECT count(*) FROM dim_customer_profile_scd2 WHERE customer_id IS NULL) AS failures
UNION ALL
SELECT 'not_null__dim_customer_profile_scd2__full_name' AS check_name, 'dim_customer_profile_scd2' AS table_name, 'full_name' AS column_name, CASE WHEN (SELECT count(*) FROM dim_customer_profile_scd2 WHERE full_name IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status, (SELECT count(*) FROM dim_customer_profile_scd2 WHERE full_name IS NULL) AS failures
UNION ALL
SELECT 'not_null__dim_customer_profile_scd2__email' AS check_name, 'dim_customer_profile_scd2' AS table_name, 'email' AS column_name, CASE WHEN (SELECT count(*) FROM dim_customer_profile_scd2 WHERE email IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status, (SELECT count(*) FROM dim_customer_profile_scd2 WHERE email IS NULL) AS failures
UNION ALL
SELECT 'not_null__dim_customer_profile_scd2__status' AS check_name, 'dim_customer_profile_scd2' AS table_name, 'status' AS column_name, CASE WHEN (SELECT count(*) FROM dim_customer_profile_scd2 WHERE status IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status, (SELECT count(*) FROM dim_customer_profile_scd2 WHERE status IS NULL) AS failures
UNION ALL
SELECT 'not_null__dim_customer_profile_scd2__updated_at' AS check_name, 'dim_customer_profile_scd2' AS table_name, 'updated_at' AS column_name, CASE WHEN (SELECT count(*) FROM dim_customer_profile_scd2 WHERE updated_at IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status, (SELECT count(*) FROM dim_customer_profile_scd2 WHERE updated_at IS NULL) AS failures
UNION ALL
SELECT 'not_null__dim_customer_profile_scd2__dbt_valid_from' AS check_name, 'dim_customer_profile_scd2' AS table_name, 'dbt_valid_from' AS column_name, CASE WHEN (SELECT count(*) FROM dim_customer_profile_scd2 WHERE dbt_valid_from IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status, (SELECT count(*) FROM dim_customer_profile_scd2 WHERE dbt_valid_from IS NULL) AS failures
UNION ALL
SELECT 'not_null__dim_customer_profile_scd2__dbt_valid_to' AS check_name, 'dim_customer_profile_scd2' AS table_name, 'dbt_valid_to' AS column_name, CASE WHEN (SELECT count(*) FROM dim_customer_profile_scd2 WHERE dbt_valid_to IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status, (SELECT count(*) FROM dim_customer_profile_scd2 WHERE dbt_valid_to IS NULL) AS failures
UNION ALL
SELECT 'not_null__dim_customer_profile_scd2__is_current' AS check_name, 'dim_customer_profile_scd2' AS table_name, 'is_current' AS column_name, CASE WHEN (SELECT count(*) FROM dim_customer_profile_scd2 WHERE is_current IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status, (SELECT count(*) FROM dim_customer_profile_scd2 WHERE is_current IS NULL) AS failures
UNION ALL
SELECT 'assert_positive_order_amounts__fct_orders__amount_dollars' AS check_name, 'fct_orders' AS table_name, 'amount_dollars' AS column_name, CASE WHEN (SELECT count(*) FROM fct_orders WHERE amount_dollars <= 0) = 0 THEN 'pass' ELSE 'fail' END AS status, (SELECT count(*) FROM fct_orders WHERE amount_dollars <= 0) AS failures

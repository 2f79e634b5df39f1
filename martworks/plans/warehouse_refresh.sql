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
SELECT 'stg_customers' AS table_name, 'staging' AS layer, count(*) AS row_count FROM stg_customers
UNION ALL
SELECT 'stg_orders' AS table_name, 'staging' AS layer, count(*) AS row_count FROM stg_orders
UNION ALL
SELECT 'stg_products' AS table_name, 'staging' AS layer, count(*) AS row_count FROM stg_products
UNION ALL
SELECT 'stg_product2' AS table_name, 'staging' AS layer, count(*) AS row_count FROM stg_product2
UNION ALL
SELECT 'stg_customer_profile_history' AS table_name, 'staging' AS layer, count(*) AS row_count FROM stg_customer_profile_history
UNION ALL
SELECT 'stg_customer_snapshot_source' AS table_name, 'staging' AS layer, count(*) AS row_count FROM stg_customer_snapshot_source
UNION ALL
SELECT 'fct_orders', 'marts', count(*) FROM fct_orders
UNION ALL
SELECT 'dim_customers', 'marts', count(*) FROM dim_customers
UNION ALL
SELECT 'fct_orders_incremental', 'marts', count(*) FROM fct_orders
UNION ALL
SELECT 'dim_customer_profile_scd2', 'marts', count(*) FROM dim_customer_profile_scd2

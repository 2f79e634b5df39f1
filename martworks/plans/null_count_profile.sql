WITH u AS (
    SELECT 'raw_customers' AS table_name, 'customer_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE customer_id IS NULL) AS null_rows FROM raw_customers
    UNION ALL
    SELECT 'raw_customers' AS table_name, 'first_name' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE first_name IS NULL) AS null_rows FROM raw_customers
    UNION ALL
    SELECT 'raw_customers' AS table_name, 'last_name' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE last_name IS NULL) AS null_rows FROM raw_customers
    UNION ALL
    SELECT 'raw_customers' AS table_name, 'email' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE email IS NULL) AS null_rows FROM raw_customers
    UNION ALL
    SELECT 'raw_customers' AS table_name, 'created_at' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE created_at IS NULL) AS null_rows FROM raw_customers
    UNION ALL
    SELECT 'raw_customers' AS table_name, 'status' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE status IS NULL) AS null_rows FROM raw_customers
    UNION ALL
    SELECT 'raw_orders' AS table_name, 'order_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE order_id IS NULL) AS null_rows FROM raw_orders
    UNION ALL
    SELECT 'raw_orders' AS table_name, 'customer_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE customer_id IS NULL) AS null_rows FROM raw_orders
    UNION ALL
    SELECT 'raw_orders' AS table_name, 'product_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE product_id IS NULL) AS null_rows FROM raw_orders
    UNION ALL
    SELECT 'raw_orders' AS table_name, 'amount_cents' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE amount_cents IS NULL) AS null_rows FROM raw_orders
    UNION ALL
    SELECT 'raw_orders' AS table_name, 'status' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE status IS NULL) AS null_rows FROM raw_orders
    UNION ALL
    SELECT 'raw_orders' AS table_name, 'ordered_at' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE ordered_at IS NULL) AS null_rows FROM raw_orders
    UNION ALL
    SELECT 'raw_orders' AS table_name, 'loaded_at' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE loaded_at IS NULL) AS null_rows FROM raw_orders
    UNION ALL
    SELECT 'raw_orders' AS table_name, 'source_file' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE source_file IS NULL) AS null_rows FROM raw_orders
    UNION ALL
    SELECT 'raw_products' AS table_name, 'product_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE product_id IS NULL) AS null_rows FROM raw_products
    UNION ALL
    SELECT 'raw_products' AS table_name, 'product_name' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE product_name IS NULL) AS null_rows FROM raw_products
    UNION ALL
    SELECT 'raw_products' AS table_name, 'category' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE category IS NULL) AS null_rows FROM raw_products
    UNION ALL
    SELECT 'raw_products' AS table_name, 'price_cents' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE price_cents IS NULL) AS null_rows FROM raw_products
    UNION ALL
    SELECT 'raw_products' AS table_name, 'is_active' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE is_active IS NULL) AS null_rows FROM raw_products
    UNION ALL
    SELECT 'raw_products2' AS table_name, 'product_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE product_id IS NULL) AS null_rows FROM raw_products2
    UNION ALL
    SELECT 'raw_products2' AS table_name, 'product_name' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE product_name IS NULL) AS null_rows FROM raw_products2
    UNION ALL
    SELECT 'raw_products2' AS table_name, 'category' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE category IS NULL) AS null_rows FROM raw_products2
    UNION ALL
    SELECT 'raw_products2' AS table_name, 'price' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE price IS NULL) AS null_rows FROM raw_products2
    UNION ALL
    SELECT 'raw_products2' AS table_name, 'is_active' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE is_active IS NULL) AS null_rows FROM raw_products2
    UNION ALL
    SELECT 'raw_products2' AS table_name, 'is_dollar' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE is_dollar IS NULL) AS null_rows FROM raw_products2
    UNION ALL
    SELECT 'raw_customer_profile_history' AS table_name, 'customer_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE customer_id IS NULL) AS null_rows FROM raw_customer_profile_history
    UNION ALL
    SELECT 'raw_customer_profile_history' AS table_name, 'full_name' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE full_name IS NULL) AS null_rows FROM raw_customer_profile_history
    UNION ALL
    SELECT 'raw_customer_profile_history' AS table_name, 'email' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE email IS NULL) AS null_rows FROM raw_customer_profile_history
    UNION ALL
    SELECT 'raw_customer_profile_history' AS table_name, 'status' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE status IS NULL) AS null_rows FROM raw_customer_profile_history
    UNION ALL
    SELECT 'raw_customer_profile_history' AS table_name, 'updated_at' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE updated_at IS NULL) AS null_rows FROM raw_customer_profile_history
    UNION ALL
    SELECT 'raw_customer_snapshot' AS table_name, 'customer_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE customer_id IS NULL) AS null_rows FROM raw_customer_snapshot
    UNION ALL
    SELECT 'raw_customer_snapshot' AS table_name, 'full_name' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE full_name IS NULL) AS null_rows FROM raw_customer_snapshot
    UNION ALL
    SELECT 'raw_customer_snapshot' AS table_name, 'email' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE email IS NULL) AS null_rows FROM raw_customer_snapshot
    UNION ALL
    SELECT 'raw_customer_snapshot' AS table_name, 'status' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE status IS NULL) AS null_rows FROM raw_customer_snapshot
    UNION ALL
    SELECT 'raw_customer_snapshot' AS table_name, 'updated_at' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE updated_at IS NULL) AS null_rows FROM raw_customer_snapshot
    UNION ALL
    SELECT 'raw_customer_snapshot' AS table_name, 'snapshot_at' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE snapshot_at IS NULL) AS null_rows FROM raw_customer_snapshot
)
SELECT * FROM u

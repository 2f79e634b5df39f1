SELECT 'raw_customers' AS table_name, count(*) AS row_count, 0 AS mismatched_rows FROM raw_customers
UNION ALL SELECT 'raw_orders', count(*), 0 FROM raw_orders
UNION ALL SELECT 'raw_products', count(*), 0 FROM raw_products
UNION ALL SELECT 'raw_products2', count(*), 0 FROM raw_products2
UNION ALL SELECT 'raw_customer_profile_history', count(*), 0 FROM raw_customer_profile_history
UNION ALL SELECT 'raw_customer_snapshot', count(*), 0 FROM raw_customer_snapshot

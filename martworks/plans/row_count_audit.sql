SELECT 'raw_customers' AS table_name, count(*) AS row_count FROM raw_customers
UNION ALL SELECT 'raw_orders', count(*) FROM raw_orders
UNION ALL SELECT 'raw_products', count(*) FROM raw_products
UNION ALL SELECT 'raw_products2', count(*) FROM raw_products2
UNION ALL SELECT 'raw_customer_profile_history', count(*) FROM raw_customer_profile_history
UNION ALL SELECT 'raw_customer_snapshot', count(*) FROM raw_customer_snapshot

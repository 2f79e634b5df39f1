SELECT * FROM raw_orders WHERE customer_id IS NULL

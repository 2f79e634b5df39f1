SELECT customer_id, full_name, email, status, updated_at, snapshot_at
FROM raw_customer_snapshot
WHERE customer_id IS NOT NULL AND updated_at IS NOT NULL

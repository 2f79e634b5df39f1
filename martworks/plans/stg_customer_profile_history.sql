SELECT customer_id, full_name, email, status, updated_at
FROM raw_customer_profile_history
WHERE customer_id IS NOT NULL AND updated_at IS NOT NULL

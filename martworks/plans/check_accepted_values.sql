SELECT status, count(*) AS n_records
FROM raw_customers
WHERE customer_id IS NOT NULL AND status IS NOT NULL AND status NOT IN ('active', 'inactive')
GROUP BY status

SELECT customer_id, first_name, last_name, first_name || ' ' || last_name AS full_name,
       email, created_at, status
FROM raw_customers
WHERE customer_id IS NOT NULL

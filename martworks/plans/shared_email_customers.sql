SELECT lower(trim(email)) AS email_normalized, count(DISTINCT customer_id) AS customers
FROM raw_customers
WHERE customer_id IS NOT NULL AND email IS NOT NULL AND lower(trim(email)) <> ''
GROUP BY 1 HAVING count(DISTINCT customer_id) >= 2

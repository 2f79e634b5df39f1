SELECT order_id, count(*) AS n_records
FROM raw_orders
WHERE order_id IS NOT NULL AND status IN ('pending', 'completed', 'cancelled')
GROUP BY order_id HAVING count(*) > 1

SELECT *, CASE WHEN order_id IS NULL THEN 'missing_order_id' ELSE 'bad_status' END AS reject_reason
FROM raw_orders
WHERE order_id IS NULL OR status IS NULL OR status NOT IN ('pending', 'completed', 'cancelled')

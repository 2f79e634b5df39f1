SELECT max(ordered_at) AS high_water_mark
FROM raw_orders
WHERE order_id IS NOT NULL AND status IN ('pending', 'completed', 'cancelled')

SELECT order_id, customer_id, product_id,
       CAST(amount_cents * 0.01 AS DECIMAL(18,2)) AS amount_dollars, status, ordered_at
FROM raw_orders
WHERE order_id IS NOT NULL AND status IN ('pending', 'completed', 'cancelled')
  AND ordered_at >= DATE '2025-12-31' - INTERVAL 100 DAY

SELECT order_id, customer_id, product_id,
       CAST(amount_cents * 0.01 AS DECIMAL(18,2)) AS amount_dollars, status, ordered_at
FROM raw_orders o
WHERE order_id IS NOT NULL AND status IN ('pending', 'completed', 'cancelled')
  AND customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM raw_customers c WHERE c.customer_id = o.customer_id)

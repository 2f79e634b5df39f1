WITH s AS (
    SELECT order_id, customer_id, product_id,
           CAST(amount_cents * 0.01 AS DECIMAL(18,2)) AS amount_dollars, status, ordered_at,
           loaded_at
    FROM raw_orders
    WHERE order_id IS NOT NULL AND status IN ('pending', 'completed', 'cancelled')
), target AS (SELECT * FROM s WHERE loaded_at < TIMESTAMP '2025-07-01 00:00:00'),
   batch AS (SELECT * FROM s WHERE loaded_at >= TIMESTAMP '2025-07-01 00:00:00')
SELECT order_id, customer_id, product_id, amount_dollars, status, ordered_at
FROM target t WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.order_id = t.order_id)
UNION ALL
SELECT order_id, customer_id, product_id, amount_dollars, status, ordered_at FROM batch

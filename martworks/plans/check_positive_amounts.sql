WITH o AS (
    SELECT order_id, customer_id, CAST(amount_cents * 0.01 AS DECIMAL(18,2)) AS amount_dollars
    FROM raw_orders
    WHERE order_id IS NOT NULL AND status IN ('pending', 'completed', 'cancelled')
)
SELECT o.order_id, o.amount_dollars
FROM o LEFT JOIN (SELECT customer_id FROM raw_customers WHERE customer_id IS NOT NULL) c
  ON o.customer_id = c.customer_id
WHERE o.amount_dollars <= 0

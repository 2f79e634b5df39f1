WITH o AS (
    SELECT order_id, customer_id, CAST(amount_cents * 0.01 AS DECIMAL(18,2)) AS amount_dollars,
           status, ordered_at
    FROM raw_orders
    WHERE order_id IS NOT NULL AND status IN ('pending', 'completed', 'cancelled')
), c AS (
    SELECT customer_id, first_name || ' ' || last_name AS full_name
    FROM raw_customers WHERE customer_id IS NOT NULL
)
SELECT o.order_id, o.customer_id, c.full_name, o.amount_dollars, o.status, o.ordered_at
FROM o LEFT JOIN c ON o.customer_id = c.customer_id

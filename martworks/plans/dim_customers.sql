WITH o AS (
    SELECT customer_id, CAST(amount_cents * 0.01 AS DECIMAL(18,2)) AS amount_dollars, ordered_at
    FROM raw_orders
    WHERE order_id IS NOT NULL AND status IN ('pending', 'completed', 'cancelled')
), m AS (
    SELECT customer_id, count(*) AS total_orders, sum(amount_dollars) AS total_spent,
           min(ordered_at) AS first_order_at, max(ordered_at) AS last_order_at
    FROM o GROUP BY customer_id
)
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS full_name, c.email, c.status,
       coalesce(m.total_orders, 0) AS total_orders,
       CAST(coalesce(m.total_spent, 0) AS DECIMAL(28,2)) AS total_spent,
       m.first_order_at, m.last_order_at
FROM raw_customers c LEFT JOIN m ON c.customer_id = m.customer_id
WHERE c.customer_id IS NOT NULL

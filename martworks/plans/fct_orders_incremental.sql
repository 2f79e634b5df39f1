WITH landed AS (
    SELECT order_id, customer_id, CAST(amount_cents * 0.01 AS DECIMAL(18,2)) AS amount_dollars,
           status, ordered_at, loaded_at
    FROM raw_orders
    WHERE order_id IS NOT NULL AND status IN ('pending', 'completed', 'cancelled')
      AND loaded_at IS NOT NULL
), runs AS (
    SELECT loaded_at, max(ordered_at) AS run_max FROM landed GROUP BY loaded_at
), marks AS (
    SELECT loaded_at,
           CASE WHEN first_value(run_max) OVER earlier IS NOT NULL THEN max(run_max) OVER earlier END AS mark,
           min(loaded_at) OVER () AS first_run
    FROM runs
    WINDOW earlier AS (ORDER BY loaded_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), entering AS (
    SELECT l.* FROM landed l JOIN marks m ON l.loaded_at = m.loaded_at
    WHERE l.loaded_at = m.first_run OR l.ordered_at > m.mark
), survivors AS (
    SELECT * FROM entering e
    WHERE e.loaded_at = (SELECT max(x.loaded_at) FROM entering x WHERE x.order_id = e.order_id)
), c AS (
    SELECT customer_id, first_name || ' ' || last_name AS full_name
    FROM raw_customers WHERE customer_id IS NOT NULL
)
SELECT s.order_id, s.customer_id, c.full_name, s.amount_dollars, s.status, s.ordered_at
FROM survivors s LEFT JOIN c ON s.customer_id = c.customer_id

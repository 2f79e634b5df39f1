WITH staged AS (
    SELECT order_id, status, loaded_at
    FROM raw_orders
    WHERE order_id IS NOT NULL AND status IN ('pending', 'completed', 'cancelled')
      AND loaded_at IS NOT NULL
), pending AS (
    SELECT order_id, min(loaded_at) AS pending_at FROM staged
    WHERE status = 'pending' GROUP BY order_id
), closing AS (
    SELECT s.order_id, p.pending_at, s.loaded_at, s.status,
           row_number() OVER (PARTITION BY s.order_id ORDER BY s.loaded_at, s.status) AS rn
    FROM staged s JOIN pending p ON s.order_id = p.order_id
    WHERE s.status IN ('completed', 'cancelled') AND s.loaded_at >= p.pending_at
)
SELECT order_id, pending_at, loaded_at AS closed_at, status AS closing_status,
       (epoch_us(loaded_at) - epoch_us(pending_at)) / 3600000000.0 AS hours_to_close
FROM closing WHERE rn = 1

WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY order_id
            ORDER BY loaded_at DESC NULLS LAST, ordered_at DESC NULLS LAST,
                     amount_dollars DESC NULLS LAST, status ASC NULLS FIRST,
                     customer_id ASC NULLS FIRST, product_id ASC NULLS FIRST) AS rn
        FROM (SELECT *, CAST(amount_cents * 0.01 AS DECIMAL(18,2)) AS amount_dollars FROM raw_orders
              WHERE order_id IS NOT NULL AND status IN ('pending', 'completed', 'cancelled')))
    WHERE rn = 1
), done AS (
    SELECT * FROM latest WHERE status = 'completed'
), buyers AS (
    SELECT customer_id, CAST(floor(epoch_us(TIMESTAMP '2026-01-02' - max(ordered_at)) / 86400000000) AS BIGINT)
               AS recency_days,
           count(*) AS orders, CAST(coalesce(sum(amount_dollars), 0) AS DECIMAL(28,2)) AS total_spent
    FROM done WHERE customer_id IS NOT NULL AND ordered_at <= TIMESTAMP '2026-01-02'
    GROUP BY customer_id
)
SELECT customer_id, recency_days, orders, total_spent,
       CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER),
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER),
       CAST(1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // count(*) OVER () AS INTEGER)
FROM buyers

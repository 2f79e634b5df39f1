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
), sales AS (
    SELECT DISTINCT customer_id, product_id FROM done WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
), pairs AS (
    SELECT a.product_id, b.product_id AS companion_id, count(*) AS common_buyers
    FROM sales a JOIN sales b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
    GROUP BY ALL
)
SELECT product_id, CAST(row_number() OVER w AS INTEGER) AS companion_rank, companion_id, common_buyers
FROM pairs
WINDOW w AS (PARTITION BY product_id ORDER BY common_buyers DESC, companion_id)
QUALIFY companion_rank <= 10

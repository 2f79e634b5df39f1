WITH landed AS (
    SELECT *, CAST(amount_cents * 0.01 AS DECIMAL(18,2)) AS amount_dollars FROM raw_orders
    WHERE order_id IS NOT NULL AND status IN ('pending', 'completed', 'cancelled')
), months AS (
    SELECT DISTINCT CAST(date_trunc('month', ordered_at) AS DATE) AS order_month,
           date_trunc('month', ordered_at) + INTERVAL 1 MONTH + INTERVAL 1 DAY AS closes
    FROM landed WHERE ordered_at IS NOT NULL
), known_then AS (
    SELECT m.order_month AS as_of_month, l.*, row_number() OVER (
        PARTITION BY m.order_month, order_id
        ORDER BY loaded_at DESC NULLS LAST, ordered_at DESC NULLS LAST,
                 amount_dollars DESC NULLS LAST, status ASC NULLS FIRST,
                 customer_id ASC NULLS FIRST, product_id ASC NULLS FIRST) AS rn
    FROM months m JOIN landed l ON l.loaded_at < m.closes
), known_now AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY loaded_at DESC NULLS LAST, ordered_at DESC NULLS LAST,
                 amount_dollars DESC NULLS LAST, status ASC NULLS FIRST,
                 customer_id ASC NULLS FIRST, product_id ASC NULLS FIRST) AS rn
    FROM landed
), closed AS (
    SELECT as_of_month AS order_month, order_id, coalesce(amount_dollars, 0) AS dollars FROM known_then
    WHERE rn = 1 AND status = 'completed' AND date_trunc('month', ordered_at) = as_of_month
), now AS (
    SELECT CAST(date_trunc('month', ordered_at) AS DATE) AS order_month, order_id,
           coalesce(amount_dollars, 0) AS dollars
    FROM known_now WHERE rn = 1 AND status = 'completed' AND ordered_at IS NOT NULL
), both_sets AS (
    SELECT order_month, order_id, c.dollars AS closed, n.dollars AS now,
           EXISTS (SELECT 1 FROM known_then k WHERE k.as_of_month = order_month AND k.order_id = order_id_) AS known
    FROM (SELECT *, order_id AS order_id_ FROM now) n FULL JOIN closed c USING (order_month, order_id)
)
SELECT order_month,
       CAST(coalesce(sum(closed), 0) AS DECIMAL(28,2)) AS closed_dollars,
       CAST(coalesce(sum(now) FILTER (NOT known), 0) AS DECIMAL(28,2)) AS late_dollars,
       CAST(coalesce(sum(now) FILTER (known AND closed IS NULL), 0) AS DECIMAL(28,2)) AS gained_dollars,
       CAST(coalesce(sum(closed) FILTER (now IS NULL), 0) AS DECIMAL(28,2)) AS lost_dollars,
       CAST(coalesce(sum(now - closed), 0) AS DECIMAL(28,2)) AS amended_dollars,
       CAST(coalesce(sum(now), 0) AS DECIMAL(28,2)) AS current_dollars
FROM both_sets GROUP BY order_month

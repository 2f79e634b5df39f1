WITH staged AS (
    SELECT order_id, customer_id, product_id,
           CAST(amount_cents * 0.01 AS DECIMAL(18,2)) AS amount_dollars, status, ordered_at,
           loaded_at
    FROM raw_orders
    WHERE order_id IS NOT NULL AND status IN ('pending', 'completed', 'cancelled')
), latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY order_id
            ORDER BY loaded_at DESC NULLS LAST, ordered_at DESC NULLS LAST,
                     amount_dollars DESC NULLS LAST, status ASC NULLS FIRST,
                     customer_id ASC NULLS FIRST, product_id ASC NULLS FIRST) AS rn
        FROM staged) WHERE rn = 1
), names AS (
    SELECT customer_id, full_name FROM (
        SELECT customer_id, first_name || ' ' || last_name AS full_name,
               row_number() OVER (PARTITION BY customer_id
                                  ORDER BY created_at DESC NULLS LAST,
                                           first_name || ' ' || last_name DESC NULLS LAST) AS rn
        FROM raw_customers WHERE customer_id IS NOT NULL) WHERE rn = 1
), current_orders AS (
    SELECT l.order_id, l.customer_id, n.full_name, l.amount_dollars, l.status, l.ordered_at,
           l.product_id
    FROM latest l LEFT JOIN names n ON l.customer_id = n.customer_id
)
, cats AS (
    SELECT product_id, min(lower(trim(category))) AS category
    FROM raw_products WHERE product_id IS NOT NULL AND is_active = true GROUP BY product_id
)
SELECT c.category, count(*) AS orders,
       CAST(coalesce(sum(o.amount_dollars), 0) AS DECIMAL(28,2)) AS revenue_dollars
FROM current_orders o LEFT JOIN cats c ON o.product_id = c.product_id
WHERE o.status = 'completed'
GROUP BY c.category

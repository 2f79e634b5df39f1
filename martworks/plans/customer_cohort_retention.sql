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
, months AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', ordered_at) AS DATE) AS order_month
    FROM current_orders
    WHERE status = 'completed' AND customer_id IS NOT NULL AND ordered_at IS NOT NULL
), active AS (
    SELECT *, min(order_month) OVER (PARTITION BY customer_id) AS cohort_month FROM months
), sizes AS (
    SELECT cohort_month, count(*) AS cohort_size FROM active
    WHERE order_month = cohort_month GROUP BY 1
)
SELECT a.cohort_month, CAST(date_diff('month', a.cohort_month, a.order_month) AS INTEGER) AS months_since,
       count(*) AS buyers, any_value(s.cohort_size) AS cohort_size,
       count(*) / any_value(s.cohort_size) AS retention
FROM active a JOIN sizes s ON a.cohort_month = s.cohort_month
GROUP BY 1, 2

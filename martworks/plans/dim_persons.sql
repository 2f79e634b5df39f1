WITH RECURSIVE held AS (
    SELECT customer_id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email FROM (
        SELECT customer_id, email FROM raw_customers
        UNION ALL SELECT customer_id, email FROM raw_customer_profile_history
        UNION ALL SELECT customer_id, email FROM raw_customer_snapshot)
    WHERE customer_id IS NOT NULL
), links AS (
    SELECT DISTINCT customer_id, min(customer_id) OVER (PARTITION BY email) AS first_id
    FROM held WHERE regexp_full_match(email, '[^@]+@[^@]+')
), edges AS (
    SELECT customer_id AS a, first_id AS b FROM links UNION SELECT first_id, customer_id FROM links
), reached AS (
    SELECT DISTINCT customer_id, customer_id AS other FROM held
    UNION
    SELECT r.customer_id, e.b FROM reached r JOIN edges e ON r.other = e.a
), persons AS (
    SELECT customer_id, min(other) AS person_id FROM reached GROUP BY customer_id
), profiles AS (
    SELECT customer_id, first_name || ' ' || last_name AS full_name, email, status, created_at AS known_at
    FROM raw_customers
    UNION ALL SELECT customer_id, full_name, email, status, updated_at
    FROM raw_customer_profile_history WHERE updated_at IS NOT NULL
    UNION ALL SELECT customer_id, full_name, email, status, updated_at
    FROM raw_customer_snapshot WHERE updated_at IS NOT NULL
), newest AS (
    SELECT person_id, full_name, email, status FROM profiles JOIN persons USING (customer_id)
    QUALIFY row_number() OVER (
        PARTITION BY person_id
        ORDER BY known_at DESC NULLS LAST, full_name DESC NULLS LAST, email DESC NULLS LAST,
                 status DESC NULLS LAST) = 1
), latest AS (
    SELECT *, CAST(amount_cents * 0.01 AS DECIMAL(18,2)) AS amount_dollars FROM raw_orders
    WHERE order_id IS NOT NULL AND status IN ('pending', 'completed', 'cancelled')
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY loaded_at DESC NULLS LAST, ordered_at DESC NULLS LAST,
                 amount_cents DESC NULLS LAST, status ASC NULLS FIRST,
                 customer_id ASC NULLS FIRST, product_id ASC NULLS FIRST) = 1
), sales AS (
    SELECT person_id, count(*) AS orders, sum(amount_dollars) AS spent, min(ordered_at) AS first_at,
           max(ordered_at) AS last_at
    FROM latest JOIN persons USING (customer_id) WHERE status = 'completed' GROUP BY person_id
), sizes AS (
    SELECT person_id, count(*) AS customer_ids FROM persons GROUP BY person_id
)
SELECT person_id, customer_ids, full_name, email, status, coalesce(orders, 0) AS total_orders,
       CAST(coalesce(spent, 0) AS DECIMAL(28,2)) AS total_spent, first_at AS first_order_at,
       last_at AS last_order_at
FROM sizes LEFT JOIN newest USING (person_id) LEFT JOIN sales USING (person_id)

WITH v AS (
    SELECT DISTINCT order_id, customer_id, product_id, amount_cents, status, ordered_at
    FROM raw_orders WHERE order_id IS NOT NULL
), n AS (SELECT order_id, count(*) AS versions FROM v GROUP BY order_id)
SELECT r.order_id, count(*) AS deliveries, any_value(n.versions) AS versions,
       min(r.loaded_at) AS first_loaded_at, max(r.loaded_at) AS last_loaded_at
FROM raw_orders r JOIN n ON r.order_id = n.order_id
GROUP BY r.order_id HAVING count(*) > 1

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
), staged AS (
    SELECT product_id, product_name, category, CAST(price_cents * 0.01 AS DECIMAL(18,2)) AS price, 1 AS feed
    FROM raw_products WHERE product_id IS NOT NULL AND is_active
    UNION ALL
    SELECT product_id, product_name, category,
           CAST(CASE WHEN is_dollar THEN price ELSE price * 0.01 END AS DECIMAL(18,2)), 2
    FROM raw_products2 WHERE product_id IS NOT NULL AND is_active
), catalogue AS (
    SELECT * FROM staged QUALIFY row_number() OVER (
        PARTITION BY product_id ORDER BY feed, price NULLS LAST, product_name, category) = 1
)
SELECT c.product_id, any_value(product_name), any_value(category), any_value(price), count(order_id),
       CAST(coalesce(sum(amount_dollars), 0) AS DECIMAL(28,2)), min(ordered_at), max(ordered_at)
FROM catalogue c LEFT JOIN done d ON d.product_id = c.product_id
GROUP BY c.product_id

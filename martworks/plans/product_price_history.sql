WITH priced AS (
    SELECT product_id, 1 AS feed, extracted_at, CAST(price_cents * 0.01 AS DECIMAL(18,2)) AS price
    FROM raw_product_extracts WHERE product_id IS NOT NULL AND is_active AND price_cents IS NOT NULL
    UNION ALL
    SELECT product_id, 2, extracted_at,
           CAST(CASE WHEN is_dollar THEN price ELSE price * 0.01 END AS DECIMAL(18,2))
    FROM raw_product2_extracts WHERE product_id IS NOT NULL AND is_active AND price IS NOT NULL
), at_time AS (
    SELECT product_id, extracted_at, min(price) AS price FROM priced p
    WHERE feed = (SELECT min(feed) FROM priced q WHERE q.product_id = p.product_id)
    GROUP BY ALL
), changes AS (
    SELECT * FROM at_time
    QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY extracted_at)
), history AS (
    SELECT product_id, price AS price_dollars, extracted_at AS dbt_valid_from,
           coalesce(lead(extracted_at) OVER w, TIMESTAMP '9999-12-31 23:59:59') AS dbt_valid_to,
           lead(extracted_at) OVER w IS NULL AS is_current
    FROM changes WINDOW w AS (PARTITION BY product_id ORDER BY extracted_at)
)
SELECT * FROM history

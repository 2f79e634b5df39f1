WITH a AS (
    SELECT DISTINCT product_id, CAST(price_cents * 0.01 AS DECIMAL(18,2)) AS p1
    FROM raw_products WHERE product_id IS NOT NULL AND is_active = true
), b AS (
    SELECT DISTINCT product_id,
           CASE WHEN is_dollar = true THEN CAST(price AS DECIMAL(18,2))
                ELSE CAST(price * 0.01 AS DECIMAL(18,2)) END AS p2
    FROM raw_products2 WHERE product_id IS NOT NULL AND is_active = true
)
SELECT DISTINCT a.product_id, a.p1 AS price_dollars_feed1, b.p2 AS price_dollars_feed2
FROM a JOIN b ON a.product_id = b.product_id
WHERE a.p1 IS DISTINCT FROM b.p2

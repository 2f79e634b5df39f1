SELECT product_id, product_name, category,
       CASE WHEN is_dollar = true THEN CAST(price AS DECIMAL(18,2))
            ELSE CAST(price * 0.01 AS DECIMAL(18,2)) END AS price_dollars,
       is_active
FROM raw_products2
WHERE product_id IS NOT NULL AND is_active = true

SELECT product_id, product_name, category,
       CAST(price_cents * 0.01 AS DECIMAL(18,2)) AS price_dollars, is_active
FROM raw_products
WHERE product_id IS NOT NULL AND is_active = true

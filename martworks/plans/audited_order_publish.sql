WITH judged AS (
    SELECT *, order_id IS NULL OR customer_id IS NULL OR amount_cents IS NULL OR status IS NULL
              OR ordered_at IS NULL OR amount_cents <= 0
              OR status NOT IN ('pending', 'completed', 'cancelled')
              OR customer_id NOT IN (SELECT customer_id FROM raw_customers WHERE customer_id IS NOT NULL) AS bad
    FROM raw_orders
), passed AS (
    SELECT source_file FROM judged GROUP BY source_file
    HAVING 100 * count(*) FILTER (bad) <= 8 * count(*)
), published AS (
    SELECT *, CAST(amount_cents * 0.01 AS DECIMAL(18,2)) AS amount_dollars
    FROM judged WHERE NOT bad AND source_file IN (SELECT source_file FROM passed)
)
SELECT order_id, customer_id, product_id, amount_dollars, status, ordered_at, loaded_at
FROM published
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY loaded_at DESC NULLS LAST, ordered_at DESC, amount_dollars DESC, status, customer_id,
             product_id NULLS FIRST) = 1

WITH staged AS (
    SELECT order_id, customer_id, status,
           CAST(amount_cents * 0.01 AS DECIMAL(18,2)) AS amount_dollars, ordered_at, loaded_at,
           md5(coalesce(status, '__dbt_null__') || '||'
               || coalesce(CAST(CAST(amount_cents * 0.01 AS DECIMAL(18,2)) AS VARCHAR), '__dbt_null__')
               || '||' || coalesce(CAST(customer_id AS VARCHAR), '__dbt_null__')
               || '||' || coalesce(CAST(ordered_at AS VARCHAR), '__dbt_null__'))
               AS scd2_change_hash
    FROM raw_orders
    WHERE order_id IS NOT NULL AND status IN ('pending', 'completed', 'cancelled')
      AND loaded_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id, loaded_at
        ORDER BY ordered_at DESC NULLS LAST, amount_cents DESC NULLS LAST, status,
                 customer_id NULLS FIRST, product_id NULLS FIRST) = 1
), marked AS (
    SELECT *, lag(scd2_change_hash) OVER (PARTITION BY order_id ORDER BY loaded_at) AS prev_hash
    FROM staged
), starts AS (
    SELECT * FROM marked WHERE prev_hash IS NULL OR prev_hash <> scd2_change_hash
)
SELECT order_id, customer_id, status, amount_dollars, ordered_at, scd2_change_hash,
       loaded_at AS dbt_valid_from,
       coalesce(lead(loaded_at) OVER w, TIMESTAMP '9999-12-31 23:59:59') AS dbt_valid_to,
       lead(loaded_at) OVER w IS NULL AS is_current
FROM starts
WINDOW w AS (PARTITION BY order_id ORDER BY loaded_at)

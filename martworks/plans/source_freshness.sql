WITH s AS (
    SELECT 'raw_customers' AS source_name, max(created_at) AS max_loaded_at,
           7 * 86400 AS warn_s, 30 * 86400 AS error_s FROM raw_customers
    UNION ALL
    SELECT 'raw_orders', max(ordered_at), 86400, 7 * 86400 FROM raw_orders
)
SELECT source_name, max_loaded_at,
       CAST(epoch(TIMESTAMP '2026-01-02 00:00:00') - epoch(max_loaded_at) AS BIGINT) AS age_seconds,
       CASE WHEN max_loaded_at IS NULL THEN 'error'
            WHEN epoch(TIMESTAMP '2026-01-02 00:00:00') - epoch(max_loaded_at) > error_s THEN 'error'
            WHEN epoch(TIMESTAMP '2026-01-02 00:00:00') - epoch(max_loaded_at) > warn_s THEN 'warn'
            ELSE 'pass' END AS status
FROM s

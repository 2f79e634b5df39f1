WITH d AS (
    SELECT DISTINCT * FROM raw_orders
)
SELECT r.source_file, max(r.loaded_at) AS loaded_at, count(*) AS row_count,
       count(*) FILTER (WHERE r.order_id IS NULL OR r.status IS NULL
                        OR r.status NOT IN ('pending', 'completed', 'cancelled')) AS rejected_rows,
       count(DISTINCT r.order_id) AS distinct_orders,
       count(*) - (SELECT count(*) FROM d WHERE d.source_file = r.source_file) AS repeated_rows
FROM raw_orders r GROUP BY r.source_file

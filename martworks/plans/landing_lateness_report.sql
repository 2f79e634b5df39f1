SELECT CAST(loaded_at AS DATE) AS load_date, count(*) AS row_count,
       count(*) FILTER (WHERE CAST(loaded_at AS DATE) - CAST(ordered_at AS DATE) > 1) AS late_rows,
       CAST(max(CAST(loaded_at AS DATE) - CAST(ordered_at AS DATE)) AS INTEGER) AS max_lag_days,
       min(ordered_at) AS earliest_ordered_at
FROM raw_orders WHERE ordered_at IS NOT NULL
GROUP BY 1

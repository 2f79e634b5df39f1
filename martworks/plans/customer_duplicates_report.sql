WITH d AS (
    SELECT customer_id, count(*) AS distinct_rows
    FROM (SELECT DISTINCT * FROM raw_customers WHERE customer_id IS NOT NULL) GROUP BY 1
)
SELECT r.customer_id, count(*) AS n_rows, any_value(d.distinct_rows) AS distinct_rows,
       any_value(d.distinct_rows) > 1 AS conflicting
FROM raw_customers r JOIN d ON r.customer_id = d.customer_id
GROUP BY r.customer_id HAVING count(*) > 1

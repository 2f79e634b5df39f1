WITH h AS (
    SELECT customer_id, full_name, email, status, updated_at,
           md5(coalesce(full_name, '__dbt_null__') || '||' || coalesce(email, '__dbt_null__')
               || '||' || coalesce(status, '__dbt_null__')) AS scd2_change_hash
    FROM raw_customer_profile_history
    WHERE customer_id IS NOT NULL AND updated_at IS NOT NULL
), linked AS (
    SELECT *,
           lag(scd2_change_hash) OVER w AS previous_scd2_change_hash,
           lead(updated_at) OVER w AS next_dbt_valid_from
    FROM h
    WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at ASC NULLS LAST, scd2_change_hash)
), starts AS (
    SELECT customer_id, full_name, email, status, updated_at, scd2_change_hash
    FROM linked
    WHERE previous_scd2_change_hash IS NULL OR previous_scd2_change_hash <> scd2_change_hash
), collapsed AS (
    SELECT customer_id, full_name, email, status, updated_at, scd2_change_hash,
           updated_at AS dbt_valid_from,
           coalesce(lead(updated_at) OVER w2, TIMESTAMP '9999-12-31 23:59:59') AS dbt_valid_to,
           lead(updated_at) OVER w2 IS NULL AS is_current
    FROM starts
    WINDOW w2 AS (PARTITION BY customer_id ORDER BY updated_at ASC NULLS LAST, scd2_change_hash)
)
, pairs AS (
    SELECT lag(status) OVER w3 AS from_status, status AS to_status,
           lag(dbt_valid_from) OVER w3 AS prev_from
    FROM collapsed
    WINDOW w3 AS (PARTITION BY customer_id ORDER BY dbt_valid_from, scd2_change_hash)
)
SELECT from_status, to_status, count(*) AS transitions
FROM pairs WHERE prev_from IS NOT NULL AND from_status IS DISTINCT FROM to_status
GROUP BY 1, 2

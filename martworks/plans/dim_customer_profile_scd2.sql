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
)
SELECT customer_id, full_name, email, status, updated_at, scd2_change_hash,
       previous_scd2_change_hash, next_dbt_valid_from, updated_at AS dbt_valid_from,
       coalesce(next_dbt_valid_from, TIMESTAMP '9999-12-31 23:59:59') AS dbt_valid_to,
       next_dbt_valid_from IS NULL AS is_current
FROM linked
WHERE previous_scd2_change_hash IS NULL OR previous_scd2_change_hash <> scd2_change_hash

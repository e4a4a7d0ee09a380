-- uses: state_runs
WITH hashed AS (
    SELECT *, md5(array_to_string([coalesce(part, '_dbt_utils_surrogate_key_null_') FOR part IN state], '-'))
              AS attributes_hash
    FROM state_runs
)
SELECT md5(concat_ws('-', customer_id, attributes_hash, epoch_us(valid_from))) AS customer_surrogate_key,
       customer_id, email, first_name, last_name, company, lifecycle_stage, lead_status, acquisition_channel, country,
       city, owner_id, attributes_hash, created_at, valid_from, valid_to, valid_to IS NULL AS is_current
FROM hashed

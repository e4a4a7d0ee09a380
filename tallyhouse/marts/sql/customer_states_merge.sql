-- uses: hashed_contacts
WITH taken AS (
    SELECT * FROM hashed_contacts
    JOIN (VALUES (DATE '2025-02-28'), (DATE '2025-04-30'), (DATE 'infinity')) AS runs(run) ON _partition_date <= run
    QUALIFY row_number() OVER (PARTITION BY run, customer_id ORDER BY updated_at DESC NULLS LAST, _loaded_at DESC) = 1
)
SELECT md5(customer_id || '-' || attributes_hash) AS customer_surrogate_key, customer_id, email, first_name,
       last_name, company, lifecycle_stage, lead_status, acquisition_channel, country, city, owner_id,
       attributes_hash, created_at, updated_at AS valid_from, NULL::TIMESTAMP AS valid_to, true AS is_current
FROM taken
QUALIFY run = max(run) OVER (PARTITION BY customer_surrogate_key)

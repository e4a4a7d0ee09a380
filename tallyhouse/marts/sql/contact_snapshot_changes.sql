WITH held AS (
    SELECT _partition_date AS snapshot_date, customer_id,
           [email, first_name, last_name, phone, company, lifecycle_stage, lead_status, country, city,
            acquisition_channel, owner_id, created_at, updated_at] AS newer
    FROM contacts_raw
    QUALIFY row_number() OVER (PARTITION BY customer_id, _partition_date ORDER BY _loaded_at DESC) = 1
), steps AS (
    SELECT snapshot_date, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date
    FROM (SELECT DISTINCT snapshot_date FROM held)
), held_before AS (
    SELECT next_date AS snapshot_date, customer_id, newer AS older
    FROM held JOIN steps USING (snapshot_date) WHERE next_date IS NOT NULL
)
SELECT snapshot_date, customer_id,
       CASE WHEN older IS NULL THEN 'insert' WHEN newer IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       list_filter(['email', 'first_name', 'last_name', 'phone', 'company', 'lifecycle_stage', 'lead_status',
                    'country', 'city', 'acquisition_channel', 'owner_id', 'created_at', 'updated_at'],
                   lambda name, i: older IS NOT NULL AND newer IS NOT NULL AND older[i] IS DISTINCT FROM newer[i]
       ) AS changed_columns
FROM held FULL JOIN held_before USING (snapshot_date, customer_id)
WHERE older IS DISTINCT FROM newer

WITH prepared AS (
    SELECT regexp_replace(COLUMNS('^(email|first_name|last_name)$'),
                          '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'),
           lower(COLUMNS('^(lifecycle_stage|lead_status|country|city|acquisition_channel)$')),
           try_cast(regexp_extract(COLUMNS('^(created_at|updated_at)$'),
               '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,9})?)Z$', 1)[:26] AS TIMESTAMP),
           customer_id, phone, company, owner_id, _partition_date, _loaded_at
    FROM contacts_raw
)
SELECT customer_id, lower(email) AS email, first_name, last_name, phone, company, lifecycle_stage, lead_status,
       country, city,
       CASE WHEN acquisition_channel IN ('organic_search', 'paid_search') THEN acquisition_channel
            WHEN acquisition_channel = 'social' THEN 'social_media'
            WHEN acquisition_channel = 'email_marketing' THEN 'email'
            WHEN acquisition_channel = 'direct_traffic' THEN 'direct'
            WHEN acquisition_channel = 'referrals' THEN 'referral'
            ELSE 'other' END AS acquisition_channel,
       owner_id, created_at, updated_at, _partition_date, make_timestamp(epoch_us(_loaded_at)) AS _loaded_at
FROM prepared

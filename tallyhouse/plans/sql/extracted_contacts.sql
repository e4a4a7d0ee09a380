-- uses: extracted_records
SELECT record ->> 'id' AS customer_id, has ->> 'email' AS email, has ->> 'firstname' AS first_name,
       has ->> 'lastname' AS last_name, has ->> 'phone' AS phone, has ->> 'company' AS company,
       has ->> 'lifecyclestage' AS lifecycle_stage, has ->> 'hs_lead_status' AS lead_status,
       has ->> 'country' AS country, has ->> 'city' AS city, has ->> 'hs_analytics_source' AS acquisition_channel,
       has ->> 'hubspot_owner_id' AS owner_id, has ->> 'createdate' AS created_at,
       has ->> 'lastmodifieddate' AS updated_at, source_name, _partition_date, load_order
FROM (SELECT *, json_extract(record, 'properties') AS has FROM extracted_records)
WHERE source_name = 'contacts'

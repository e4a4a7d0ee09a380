-- uses: extracted_records
SELECT record ->> 'id' AS ticket_id, record ->> 'subject' AS subject, record ->> 'status' AS status,
       (record ->> 'priority')::BIGINT AS priority, record ->> '$.requester.email' AS requester_email,
       json_extract(record, 'tags')::VARCHAR[] AS tags, record ->> 'created_at' AS created_at, source_name,
       _partition_date
FROM extracted_records
WHERE source_name = 'tickets'

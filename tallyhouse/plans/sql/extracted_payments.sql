-- uses: extracted_records
SELECT record ->> 'id' AS payment_id, record ->> 'customer' AS customer_id,
       ((record ->> 'amount')::BIGINT * 0.01)::DECIMAL(18, 2) AS amount,
       (if(json_exists(record, 'amount_refunded'), record ->> 'amount_refunded', '0')::BIGINT * 0.01)::DECIMAL(18, 2)
           AS amount_refunded,
       upper(record ->> 'currency') AS currency, record ->> 'status' AS status, (record ->> 'paid')::BOOLEAN AS paid,
       if(json_exists(record, 'refunded'), record ->> 'refunded', 'false')::BOOLEAN AS refunded,
       record ->> 'description' AS description, record ->> 'receipt_email' AS receipt_email,
       record ->> 'failure_code' AS failure_code, record ->> 'failure_message' AS failure_message,
       (record ->> 'created')::BIGINT AS created_at, source_name, _partition_date, load_order
FROM extracted_records
WHERE source_name = 'payments' AND coalesce(make_timestamp(created_at * 1000000)::DATE = _partition_date, true)

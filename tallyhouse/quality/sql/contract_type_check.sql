-- uses: landed_objects, landed_values
WITH declared(source_name, names, expected) AS (
    VALUES ('payments', ['payment_id', 'currency', 'status'], 'string'),
           ('payments', ['amount', 'amount_refunded'], 'number'),
           ('payments', ['paid', 'refunded'], 'boolean'),
           ('payments', ['created_at'], 'whole'),
           ('contacts', ['customer_id', 'email', 'lifecycle_stage', 'acquisition_channel'], 'string'),
           ('contacts', ['created_at', 'updated_at'], 'time')
)
SELECT run_date, source_name, column_name, count(*) AS total_rows, count(found.record_id) > 0 AS column_present,
       count(kind) FILTER (NOT CASE expected
           WHEN 'whole' THEN regexp_full_match(json_value, '-?\d+')
           WHEN 'time' THEN kind = 'string' AND try_cast(regexp_extract(json_value ->> '$',
               '^(\d{4}-\d\d-\d\d)T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,9})?Z$', 1) AS DATE) IS NOT NULL
           ELSE kind = expected END) AS failed_rows,
       column_present AND failed_rows = 0 AS passed
FROM (SELECT *, unnest(names) AS column_name FROM landed_objects JOIN declared USING (source_name))
LEFT JOIN landed_values AS found USING (run_date, source_name, record_id, column_name)
GROUP BY run_date, source_name, column_name

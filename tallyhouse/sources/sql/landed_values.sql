-- uses: landed_objects
SELECT record_id, source_name, run_date, entry.key AS column_name, entry.value AS json_value,
       CASE WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' WHEN entry.type = 'VARCHAR' THEN 'string'
            ELSE nullif(lower(entry.type), 'null') END AS kind
FROM landed_objects, json_each(payload) AS entry

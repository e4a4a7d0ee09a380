-- uses: landed_values
SELECT source_name, column_name,
       CASE string_agg(DISTINCT kind)
            WHEN 'number' THEN if(count(kind) = count(try_cast(regexp_extract(json_value, '^-?\d+$') AS BIGINT)),
                                  'bigint', 'double')
            WHEN 'boolean' THEN 'boolean' WHEN 'array' THEN 'array' WHEN 'object' THEN 'struct'
            ELSE 'string' END AS inferred_type,
       count(*) AS present_count, count(*) - count(kind) AS null_count
FROM landed_values
GROUP BY source_name, column_name

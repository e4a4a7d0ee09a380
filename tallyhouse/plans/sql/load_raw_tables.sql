-- uses: batch_validation, landed_objects
WITH batches AS (
    SELECT run_date, source_name, count(errors) OVER (PARTITION BY run_date) = 0 AS accepted FROM batch_validation
)
SELECT run_date, source_name, source_name || '_raw' AS table_name, accepted,
       count(record_id) FILTER (accepted) AS rows_loaded,
       sum(rows_loaded) OVER (PARTITION BY source_name ORDER BY run_date)::BIGINT AS table_rows
FROM batches LEFT JOIN landed_objects USING (run_date, source_name)
GROUP BY run_date, source_name, accepted

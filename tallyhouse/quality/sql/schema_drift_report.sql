-- uses: landed_objects, landed_values
WITH steps AS (
    SELECT source_name, run_date, lag(run_date) OVER (PARTITION BY source_name ORDER BY run_date) AS previous_date
    FROM (SELECT DISTINCT source_name, run_date FROM landed_objects)
    QUALIFY previous_date IS NOT NULL
), seen AS (
    SELECT source_name, run_date, column_name, coalesce(string_agg(DISTINCT kind, ',' ORDER BY kind), '') AS kinds
    FROM landed_values
    GROUP BY ALL
)
SELECT source_name, run_date, column_name, previous_date,
       CASE WHEN old_kinds IS NULL THEN 'added' WHEN new_kinds IS NULL THEN 'removed' ELSE 'retyped' END AS change_type,
       old_kinds, new_kinds
FROM steps
JOIN (SELECT DISTINCT source_name, column_name FROM seen) USING (source_name)
LEFT JOIN seen AS earlier(source_name, previous_date, column_name, old_kinds)
    USING (source_name, previous_date, column_name)
LEFT JOIN seen AS later(source_name, run_date, column_name, new_kinds)
    USING (source_name, run_date, column_name)
WHERE old_kinds IS DISTINCT FROM new_kinds

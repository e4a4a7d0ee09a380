-- uses: reached_cursors, multi_source_extract
SELECT source_name, run_date AS _partition_date, unnest(listed) AS record,
       [pull_id, page_number, generate_subscripts(listed, 1)] AS load_order
FROM reached_cursors JOIN multi_source_extract USING (source_name, run_date)
WHERE succeeded

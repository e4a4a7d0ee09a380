-- uses: landed_objects
SELECT line.source_name, line.run_date, count(readable.record_id) AS rows_loaded,
       count(*) - rows_loaded AS rows_quarantined, make_timestamp(epoch_us(max(line.landed_at))) AS last_landed_at
FROM landed_records AS line LEFT JOIN landed_objects AS readable ON readable.record_id = line.record_id
GROUP BY line.source_name, line.run_date

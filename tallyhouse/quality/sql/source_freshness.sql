-- uses: raw_loads
WITH expected AS (
    SELECT unnest(['payments', 'shop_orders', 'web_events']) AS source_name, midnight::DATE AS run_date,
           midnight + INTERVAL '31 hours 30 minutes' AS deadline
    FROM generate_series(DATE '2025-01-01', DATE '2025-06-30', INTERVAL 1 DAY) AS calendar(midnight)
)
SELECT source_name, run_date, count(loaded_at) AS rows_loaded, min(loaded_at) AS first_loaded_at,
       CASE WHEN rows_loaded = 0 THEN 'missing' WHEN first_loaded_at > deadline THEN 'late' ELSE 'on_time' END
           AS freshness,
       count(*) FILTER (loaded_at > deadline) AS rows_after_deadline
FROM expected LEFT JOIN raw_loads USING (source_name, run_date)
GROUP BY source_name, run_date, deadline

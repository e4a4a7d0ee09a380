-- uses: raw_loads
SELECT run_date, counted_as AS source_name, count(*) AS rows_loaded, count(DISTINCT source_name) AS sources_loaded,
       max(loaded_at) AS last_loaded_at, format('{}: {:,} rows', counted_as, count(*)) AS summary_line
FROM (SELECT *, unnest([source_name, 'total']) AS counted_as FROM raw_loads)
GROUP BY run_date, counted_as

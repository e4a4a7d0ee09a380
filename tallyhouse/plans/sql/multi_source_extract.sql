-- uses: paged_source_scan
SELECT run_date, source_name, count(*) AS pulls, count(*) FILTER (NOT succeeded) AS failed_pulls,
       failed_pulls = 0 AS succeeded, if(failed_pulls = 0, sum(records), 0)::BIGINT AS records
FROM paged_source_scan
GROUP BY run_date, source_name

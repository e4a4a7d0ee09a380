-- uses: contact_versions, funnel_stages
WITH spans AS (
    SELECT lifecycle_stage AS stage, version_at::DATE AS since,
           lead(version_at::DATE, 1, DATE 'infinity') OVER (PARTITION BY customer_id ORDER BY version_at) AS ended
    FROM contact_versions
), cells AS (
    SELECT unnest(generate_series(DATE '2024-12-31', DATE '2025-06-30', INTERVAL 1 DAY))::DATE AS funnel_date,
           lifecycle_stage
    FROM funnel_stages
)
SELECT funnel_date, lifecycle_stage, count(stage) AS customer_count,
       count(stage) - lag(count(stage)) OVER (PARTITION BY lifecycle_stage ORDER BY funnel_date) AS net_change
FROM cells LEFT JOIN spans ON stage = lifecycle_stage AND since <= funnel_date AND funnel_date < ended
GROUP BY funnel_date, lifecycle_stage
QUALIFY net_change IS NOT NULL

-- uses: contact_versions
WITH stays AS (
    SELECT * FROM contact_versions WHERE lifecycle_stage IS NOT NULL
    QUALIFY lifecycle_stage IS DISTINCT FROM lag(lifecycle_stage) OVER (PARTITION BY customer_id ORDER BY version_at)
), moves AS (
    SELECT customer_id, lifecycle_stage AS from_stage, lead(lifecycle_stage) OVER onward AS to_stage,
           (epoch_us(lead(version_at) OVER onward) - epoch_us(version_at)) / 86400e6 AS stayed
    FROM stays
    WINDOW onward AS (PARTITION BY customer_id ORDER BY version_at)
)
SELECT from_stage, to_stage, count(*) AS transitions, count(DISTINCT customer_id) AS contacts,
       avg(stayed) AS avg_days, median(stayed) AS median_days,
       count(*) / sum(count(*)) OVER (PARTITION BY from_stage) AS share_of_exits
FROM moves
WHERE to_stage IS NOT NULL
GROUP BY from_stage, to_stage

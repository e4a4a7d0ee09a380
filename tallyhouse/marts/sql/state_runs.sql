-- uses: contact_versions
WITH marked AS (
    SELECT *, [lifecycle_stage, lead_status, acquisition_channel, country] AS state,
           state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY version_at) AS opens
    FROM contact_versions
), runs AS (
    SELECT *, max(version_at) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY version_at) AS valid_from
    FROM marked
), last_rows AS (
    SELECT * FROM runs QUALIFY version_at = max(version_at) OVER (PARTITION BY customer_id, valid_from)
)
SELECT *, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to FROM last_rows

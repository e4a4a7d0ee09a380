-- uses: cleaned_contacts
WITH snapshots AS (
    SELECT _partition_date, row_number() OVER (ORDER BY _partition_date) AS number
    FROM (SELECT DISTINCT _partition_date FROM cleaned_contacts)
), held AS (
    SELECT * FROM cleaned_contacts JOIN snapshots USING (_partition_date)
    QUALIFY row_number() OVER (PARTITION BY customer_id, number ORDER BY _loaded_at DESC) = 1
), islands AS (
    SELECT *, number - row_number() OVER (
               PARTITION BY customer_id, lifecycle_stage, lead_status, acquisition_channel, country ORDER BY number
           ) AS island
    FROM held
), runs AS (
    SELECT customer_id, lifecycle_stage, lead_status, acquisition_channel, country, island,
           min(_partition_date) AS valid_from, max(number) + 1 AS ended_by
    FROM islands GROUP BY ALL
)
SELECT runs.* EXCLUDE (island, ended_by), snapshots._partition_date AS valid_to, valid_to IS NULL AS is_current,
       CASE WHEN valid_to IS NULL THEN NULL WHEN held.number IS NULL THEN 'deleted' ELSE 'changed' END AS end_reason
FROM runs
LEFT JOIN snapshots ON snapshots.number = ended_by
LEFT JOIN held ON held.number = ended_by AND held.customer_id = runs.customer_id

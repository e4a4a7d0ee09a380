-- uses: state_runs, cleaned_contacts
WITH newest AS (
    SELECT * FROM cleaned_contacts WHERE _partition_date = (SELECT max(_partition_date) FROM cleaned_contacts)
), judged AS (
    SELECT *, valid_to IS NULL AND customer_id NOT IN (SELECT customer_id FROM newest) AS is_deleted FROM state_runs
)
SELECT customer_id, lifecycle_stage, lead_status, acquisition_channel, country, valid_from,
       if(is_deleted, greatest(valid_from, (SELECT min(_loaded_at) FROM newest)), valid_to) AS valid_to,
       judged.valid_to IS NULL AND NOT is_deleted AS is_current, is_deleted
FROM judged

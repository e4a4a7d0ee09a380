-- uses: state_runs
SELECT customer_id, lifecycle_stage, lead_status, acquisition_channel, country, valid_from, valid_to,
       valid_to IS NULL AS is_current
FROM state_runs

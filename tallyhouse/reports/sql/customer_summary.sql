-- uses: stage_contacts
SELECT lifecycle_stage, acquisition_channel, count(*) AS customer_count FROM stage_contacts GROUP BY ALL

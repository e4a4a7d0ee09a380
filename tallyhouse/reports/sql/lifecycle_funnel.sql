-- uses: funnel_stages, stage_contacts
SELECT stage_order, lifecycle_stage, stage_label, count(customer_id) AS customer_count
FROM funnel_stages LEFT JOIN stage_contacts USING (lifecycle_stage)
GROUP BY ALL

-- uses: period_revenue, stage_contacts
WITH contacts AS (
    SELECT count(*) AS total_contacts, count(*) FILTER (lifecycle_stage = 'customer') AS paying_customers,
           coalesce(100 * paying_customers / nullif(total_contacts, 0), 0) AS conversion_pct
    FROM stage_contacts
)
SELECT current_net AS net_revenue, prior_net_revenue, change_pct, avg_daily_mrr, contacts.*
FROM (FROM period_revenue WHERE all_currencies) POSITIONAL JOIN contacts

-- uses: dated_revenue, stage_contacts, monthly_ad_spend
WITH revenue AS (
    SELECT payment_month AS report_month, acquisition_channel AS channel, sum(net) AS earned
    FROM dated_revenue JOIN stage_contacts USING (customer_id)
    GROUP BY ALL
)
SELECT report_month, channel, coalesce(earned, 0)::DECIMAL(28, 2) AS net_revenue,
       coalesce(spent, 0)::DECIMAL(28, 2) AS spend, CASE WHEN spend > 0 THEN net_revenue::DOUBLE / spend END AS roas
FROM monthly_ad_spend FULL JOIN revenue USING (report_month, channel)

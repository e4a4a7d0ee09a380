-- uses: active_months, stage_contacts, monthly_ad_spend
WITH newcomers AS (
    SELECT cohort_month AS report_month, acquisition_channel AS channel, count(DISTINCT customer_id) AS joined
    FROM active_months JOIN stage_contacts USING (customer_id)
    GROUP BY ALL
)
SELECT report_month, channel, coalesce(spent, 0)::DECIMAL(28, 2) AS spend, coalesce(joined, 0) AS new_customers,
       spend::DOUBLE / joined AS cac, joined IS NULL AS missing_denominator
FROM monthly_ad_spend FULL JOIN newcomers USING (report_month, channel)

-- uses: dated_revenue, stage_contacts, monthly_ad_spend
WITH entries AS (
    SELECT acquisition_channel AS channel, min(payment_month) OVER (PARTITION BY customer_id) AS cohort_month,
           payment_month AS month, customer_id,
           round(net::DECIMAL(20, 2) * if(p.currency = 'USD', 1, r.usd_rate)::DECIMAL(18, 6), 2) AS dollars
    FROM dated_revenue AS p
    JOIN stage_contacts USING (customer_id)
    ASOF LEFT JOIN fx_rates AS r ON r.currency = p.currency AND p.payment_date >= r.rate_date
    UNION ALL BY NAME
    SELECT channel, report_month AS cohort_month, report_month AS month, spent FROM monthly_ad_spend
), calendar AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS calendar_month FROM entries
)
SELECT channel, cohort_month, date_diff('month', cohort_month, calendar_month)::INTEGER AS months_since,
       count(DISTINCT customer_id) AS new_customers, coalesce(sum(spent), 0)::DECIMAL(28, 2) AS spend,
       coalesce(sum(dollars), 0)::DECIMAL(28, 2) AS revenue_so_far,
       CASE WHEN spend > 0 THEN revenue_so_far::DOUBLE / spend END AS payback_ratio
FROM entries JOIN calendar ON calendar_month >= month
GROUP BY channel, cohort_month, calendar_month

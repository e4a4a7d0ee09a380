-- uses: active_months, revenue_months
WITH cells AS (
    SELECT cohort_month, cohort_size, calendar_month AS payment_month
    FROM (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM active_months GROUP BY cohort_month)
    JOIN revenue_months ON calendar_month BETWEEN cohort_month AND (SELECT max(payment_month) FROM active_months)
)
SELECT cohort_month, date_diff('month', cohort_month, payment_month)::INTEGER AS months_since, cohort_size,
       count(customer_id) AS active_customers, active_customers / cohort_size AS retention_rate,
       coalesce(sum(net), 0)::DECIMAL(28, 2) AS net_revenue,
       sum(sum(net)) OVER (PARTITION BY cohort_month ORDER BY payment_month)::DOUBLE / cohort_size AS value_per_customer
FROM cells LEFT JOIN active_months USING (cohort_month, payment_month)
GROUP BY cohort_month, payment_month, cohort_size

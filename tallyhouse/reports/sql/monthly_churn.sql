-- uses: active_months, revenue_months
WITH customers AS (
    SELECT cohort_month, list(payment_month) AS active_in FROM active_months GROUP BY customer_id, cohort_month
), states AS (
    SELECT calendar_month AS churn_month, calendar_month = cohort_month AS is_new,
           list_contains(active_in, calendar_month) AS pays,
           list_contains(active_in, (calendar_month - INTERVAL 1 MONTH)::DATE) AS paid
    FROM customers JOIN revenue_months ON calendar_month >= cohort_month
    WHERE calendar_month > (SELECT min(payment_month) FROM active_months)
      AND calendar_month <= (SELECT max(payment_month) FROM active_months)
)
SELECT churn_month, count(*) FILTER (paid) AS previous_customers, count(*) FILTER (pays) AS active_customers,
       count(*) FILTER (paid AND NOT pays) AS churned_customers, count(*) FILTER (is_new) AS new_customers,
       count(*) FILTER (pays AND NOT paid AND NOT is_new) AS returned_customers,
       churned_customers / nullif(previous_customers, 0) AS churn_rate
FROM states
GROUP BY churn_month

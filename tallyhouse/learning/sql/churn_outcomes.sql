-- uses: revenue_known_before_june, active_months
SELECT DISTINCT customer_id,
       customer_id NOT IN (SELECT customer_id FROM active_months WHERE payment_month = DATE '2025-06-01') AS churned
FROM revenue_known_before_june
WHERE payment_date >= DATE '2025-05-01'

-- uses: measured_payments
SELECT customer_id, currency, count(*) AS payment_count, sum(net)::DECIMAL(28, 2) AS lifetime_value,
       sum(net)::DOUBLE / count(*) AS avg_payment_value, min(payment_date) AS first_payment_date,
       max(payment_date) AS last_payment_date, count(DISTINCT payment_month) AS active_months
FROM measured_payments
WHERE status = 'succeeded' AND customer_id IS NOT NULL
GROUP BY customer_id, currency

-- uses: measured_payments, stage_contacts
WITH charges AS (
    SELECT customer_id, status, created_at AS charged_at,
           max(created_at) FILTER (status = 'succeeded') OVER (PARTITION BY customer_id) AS last_paid_at
    FROM measured_payments
    WHERE customer_id IS NOT NULL AND payment_date <= DATE '2025-06-30'
)
SELECT customer_id, last_paid_at::DATE AS last_payment_date,
       (DATE '2025-06-30' - last_payment_date)::INTEGER AS days_since_payment,
       CASE WHEN days_since_payment > 90 THEN 'churned' WHEN days_since_payment > 60 THEN 'high_risk'
            WHEN days_since_payment > 30 THEN 'at_risk' ELSE 'active' END AS risk_segment,
       count(*) FILTER (status = 'failed' AND charged_at > last_paid_at) AS failed_since, owner_id
FROM charges LEFT JOIN stage_contacts USING (customer_id)
WHERE last_paid_at IS NOT NULL
GROUP BY customer_id, last_paid_at, owner_id

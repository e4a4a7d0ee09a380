-- uses: stage_contacts, stage_payments
SELECT acquisition_channel, count(*) AS total_contacts,
       count(*) FILTER (lifecycle_stage = 'customer') AS paying_customers,
       100 * paying_customers / total_contacts AS conversion_pct,
       count(*) FILTER (has_paid) AS contacts_with_payment,
       100 * contacts_with_payment / total_contacts AS payment_conversion_pct
FROM (
    SELECT *, customer_id IN (SELECT customer_id FROM stage_payments WHERE status = 'succeeded') AS has_paid
    FROM stage_contacts
)
GROUP BY acquisition_channel

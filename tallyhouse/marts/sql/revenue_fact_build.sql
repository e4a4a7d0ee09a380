-- uses: measured_payments, stage_contacts
SELECT md5(payment_id) AS revenue_key, payment_id, customer_id, email, acquisition_channel, country, lifecycle_stage,
       payment_date, currency, status, is_paid, is_refunded, amount, amount_refunded, net_revenue, mrr_contribution,
       payment.created_at, payment._partition_date
FROM measured_payments AS payment
LEFT JOIN stage_contacts USING (customer_id)

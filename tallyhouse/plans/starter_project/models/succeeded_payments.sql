SELECT payment_id, customer_id, currency, created_at, amount, amount_refunded
FROM stg_payments
WHERE status = 'succeeded'

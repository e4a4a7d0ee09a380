SELECT payment_id, currency, created_at, amount, amount_refunded
FROM succeeded_payments
WHERE amount_refunded > 0

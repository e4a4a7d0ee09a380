SELECT payment_id, amount, amount_refunded
FROM refunds
WHERE amount_refunded > amount

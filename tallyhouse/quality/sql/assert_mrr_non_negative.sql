-- uses: measured_payments
SELECT payment_id, mrr_contribution, amount, amount_refunded FROM measured_payments WHERE mrr_contribution < 0

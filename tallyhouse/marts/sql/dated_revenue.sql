-- uses: measured_payments
SELECT * FROM measured_payments WHERE status = 'succeeded' AND payment_date IS NOT NULL

-- uses: cleaned_payments
SELECT *, created_at::DATE AS payment_date, (amount - amount_refunded)::DECIMAL(18, 2) AS net_revenue,
       if(status = 'succeeded' AND is_refunded = false, amount, 0)::DECIMAL(18, 2) AS mrr_contribution
FROM cleaned_payments

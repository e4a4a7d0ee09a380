-- uses: staged_orders, stage_payments
SELECT order_id, o.payment_id,
       CASE WHEN o.payment_id IS NULL THEN 'no_payment'
            WHEN p.payment_id IS NULL THEN 'unknown_payment'
            WHEN coalesce(status, '') <> 'succeeded' THEN 'not_succeeded'
            WHEN order_status = 'cancelled' AND NOT coalesce(is_refunded, false) THEN 'cancelled_not_refunded'
            WHEN coalesce(o.currency <> p.currency, true) THEN 'currency_mismatch'
            WHEN coalesce(total_price <> amount, true) THEN 'amount_mismatch'
            ELSE 'matched' END AS outcome,
       (total_price - amount)::DECIMAL(18, 2) AS difference,
       count(o.payment_id) OVER (PARTITION BY o.payment_id) > 1 AS shared_payment
FROM staged_orders AS o LEFT JOIN stage_payments AS p ON p.payment_id = o.payment_id

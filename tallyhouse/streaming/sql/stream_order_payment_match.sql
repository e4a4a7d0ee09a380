-- uses: cleaned_payments
SELECT DISTINCT order_id, payment_id, make_timestamp(epoch_us(o.created_at)) AS ordered_at, p.created_at AS paid_at,
       (epoch_us(paid_at) - epoch_us(ordered_at)) // 1000000 AS seconds_to_pay
FROM shop_orders_raw AS o JOIN cleaned_payments AS p USING (payment_id)
WHERE status = 'succeeded' AND paid_at BETWEEN ordered_at AND ordered_at + INTERVAL 24 HOUR

SELECT trunc(created_at, 'month') AS charge_month, currency, count(*) AS refunds, sum(amount_refunded) AS refunded
FROM refunds
GROUP BY ALL

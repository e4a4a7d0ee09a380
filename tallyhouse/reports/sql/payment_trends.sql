-- uses: measured_payments
WITH daily AS (
    SELECT payment_date, currency, count(*) AS payment_count,
           count(*) FILTER (status = 'succeeded') AS succeeded_count,
           count(*) FILTER (status = 'failed') AS failed_count,
           failed_count / nullif(succeeded_count + failed_count, 0) AS failure_rate,
           count(*) FILTER (status = 'succeeded' AND amount_refunded > 0) / nullif(succeeded_count, 0) AS refund_rate,
           sum(if(status = 'succeeded', net, 0))::DECIMAL(28, 2) AS net_revenue
    FROM measured_payments
    WHERE payment_date IS NOT NULL
    GROUP BY payment_date, currency
)
SELECT d.*, sum(e.net_revenue) FILTER (d.payment_date - e.payment_date < 7)::DECIMAL(28, 2) AS net_revenue_7d,
       sum(e.net_revenue)::DECIMAL(28, 2) AS net_revenue_30d
FROM daily AS d
JOIN daily AS e ON e.currency IS NOT DISTINCT FROM d.currency AND d.payment_date - e.payment_date BETWEEN 0 AND 29
GROUP BY ALL

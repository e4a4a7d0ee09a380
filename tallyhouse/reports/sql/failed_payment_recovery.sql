-- uses: stage_payments
WITH failures AS (
    SELECT failure_code, currency, amount,
           (SELECT min(epoch(s.created_at) - epoch(f.created_at)) FROM stage_payments AS s
            WHERE s.status = 'succeeded' AND s.customer_id = f.customer_id AND s.currency = f.currency
              AND s.amount = f.amount AND s.created_at > f.created_at
              AND s.created_at <= f.created_at + INTERVAL 7 DAY) AS delay
    FROM stage_payments AS f
    WHERE status = 'failed' AND COLUMNS(['customer_id', 'currency', 'amount', 'created_at']) IS NOT NULL
)
SELECT failure_code, currency, count(*) AS failed_count, sum(amount)::DECIMAL(28, 2) AS failed_amount,
       count(delay) AS recovered_count, sum(if(delay IS NULL, 0, amount))::DECIMAL(28, 2) AS recovered_amount,
       count(delay) / count(*) AS recovery_rate, avg(delay) / 3600 AS avg_hours_to_recover
FROM failures
GROUP BY failure_code, currency

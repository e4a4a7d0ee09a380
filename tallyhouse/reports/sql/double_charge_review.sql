-- uses: dated_revenue
SELECT payment_id, lag(payment_id) OVER alike AS repeats, customer_id, currency, amount,
       date_diff('second', lag(created_at) OVER alike, created_at) AS seconds_apart
FROM dated_revenue
WHERE amount > 0 AND is_refunded IS NOT TRUE AND customer_id IS NOT NULL AND currency IS NOT NULL
WINDOW alike AS (PARTITION BY customer_id, currency, amount ORDER BY created_at, payment_id)
QUALIFY seconds_apart <= 3600

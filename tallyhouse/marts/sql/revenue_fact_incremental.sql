-- uses: payment_loads, cleaned_contacts
WITH runs(run, cutoff) AS (
    VALUES (1, TIMESTAMP '2025-06-01 12:00:00'), (2, TIMESTAMP '2025-06-16 12:00:00'), (3, TIMESTAMP 'infinity')
), payments AS (
    SELECT * FROM payment_loads JOIN runs ON _loaded_at < cutoff
    QUALIFY row_number() OVER (PARTITION BY run, payment_id ORDER BY _loaded_at DESC) = 1
), contacts AS (
    SELECT * FROM cleaned_contacts JOIN runs ON _loaded_at < cutoff
    QUALIFY row_number() OVER (PARTITION BY run, customer_id ORDER BY updated_at DESC NULLS LAST, _loaded_at DESC) = 1
), first_run AS (
    SELECT * FROM payments WHERE run = 1
), two_runs AS (
    SELECT * FROM first_run
    UNION ALL
    SELECT * FROM payments WHERE run = 2 AND _partition_date > ALL (SELECT DISTINCT _partition_date FROM first_run)
), three_runs AS (
    SELECT * FROM two_runs
    UNION ALL
    SELECT * FROM payments WHERE run = 3 AND _partition_date > ALL (SELECT DISTINCT _partition_date FROM two_runs)
)
SELECT md5(payment_id) AS revenue_key, payment_id, customer_id, email, acquisition_channel, country, lifecycle_stage,
       payment_date, currency, status, is_paid, is_refunded, amount, amount_refunded, net_revenue, mrr_contribution,
       taken.created_at, taken._partition_date
FROM three_runs AS taken
LEFT JOIN contacts USING (run, customer_id)
QUALIFY run = max(run) OVER (PARTITION BY payment_id)

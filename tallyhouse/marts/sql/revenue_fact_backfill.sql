-- uses: payment_loads, measured_payments
WITH earlier AS (
    SELECT * FROM payment_loads WHERE _loaded_at < TIMESTAMP '2025-06-01 12:00:00'
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY _loaded_at DESC) = 1
), covered AS (
    SELECT payment_id FROM (FROM earlier UNION ALL BY NAME FROM measured_payments)
    WHERE payment_date BETWEEN DATE '2025-05-09' AND DATE '2025-05-14'
)
SELECT payment_id, payment_date, status, net_revenue, _loaded_at, true AS backfilled
FROM measured_payments SEMI JOIN covered USING (payment_id)
UNION ALL
SELECT payment_id, payment_date, status, net_revenue, _loaded_at, false
FROM earlier ANTI JOIN covered USING (payment_id)

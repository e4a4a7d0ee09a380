-- uses: revenue_fact_build, revenue_fact_incremental
SELECT r.payment_id,
       CASE WHEN s.payment_id IS NULL THEN 'missing'
            WHEN (s.customer_id, s.created_at, s.currency, s.status, s.is_paid, s.is_refunded, s.amount,
                  s.amount_refunded) IS DISTINCT FROM
                 (r.customer_id, r.created_at, r.currency, r.status, r.is_paid, r.is_refunded, r.amount,
                  r.amount_refunded) THEN 'stale_payment'
            WHEN (s.email, s.acquisition_channel, s.country, s.lifecycle_stage) IS DISTINCT FROM
                 (r.email, r.acquisition_channel, r.country, r.lifecycle_stage) THEN 'stale_contact'
       END AS drift,
       r.payment_date, s.net_revenue AS stored_net, r.net_revenue AS rebuilt_net
FROM revenue_fact_build AS r
LEFT JOIN revenue_fact_incremental AS s ON r.payment_id = s.payment_id
WHERE drift IS NOT NULL

-- uses: payment_loads, cleaned_contacts
WITH runs(run_date) AS (
    VALUES (DATE '2025-04-30'), (DATE '2025-05-31'), (DATE '2025-06-30')
), payment_state AS (
    SELECT run_date, count(*) AS payments, sum(net_revenue) AS net,
           count(*) FILTER ((status IN ('succeeded', 'pending', 'failed') AND amount >= 0 AND amount_refunded <= amount
               AND currency NOT NULL AND is_paid NOT NULL AND is_refunded NOT NULL AND created_at NOT NULL
           ) IS NOT TRUE) AS bad
    FROM (FROM payment_loads JOIN runs ON _partition_date <= run_date
          QUALIFY row_number() OVER (PARTITION BY run_date, payment_id ORDER BY _loaded_at DESC) = 1)
    GROUP BY run_date
), contact_state AS (
    SELECT run_date, count(*) AS contacts,
           count(*) FILTER (email IS NULL OR created_at IS NULL OR updated_at < created_at OR lifecycle_stage NOT IN (
               'subscriber', 'lead', 'marketingqualifiedlead', 'salesqualifiedlead', 'opportunity', 'customer',
               'evangelist', 'other')) AS bad
    FROM (FROM cleaned_contacts JOIN runs ON _partition_date <= run_date
          QUALIFY row_number() OVER (PARTITION BY run_date, customer_id
                                     ORDER BY updated_at DESC NULLS LAST, _loaded_at DESC) = 1)
    GROUP BY run_date
), judged AS (
    SELECT run_date, coalesce(p.bad, 0) AS bad_payments, coalesce(c.bad, 0) AS bad_contacts,
           bad_payments + bad_contacts = 0 AS published, payments, net, contacts
    FROM runs LEFT JOIN payment_state AS p USING (run_date) LEFT JOIN contact_state AS c USING (run_date)
)
SELECT run_date, bad_payments, bad_contacts, published,
       coalesce(arg_max(payments, run_date) FILTER (published) OVER so_far, 0) AS fact_rows,
       coalesce(arg_max(net, run_date) FILTER (published) OVER so_far, 0)::DECIMAL(28, 2) AS net_revenue,
       coalesce(arg_max(contacts, run_date) FILTER (published) OVER so_far, 0) AS dim_customers
FROM judged
WINDOW so_far AS (ORDER BY run_date)

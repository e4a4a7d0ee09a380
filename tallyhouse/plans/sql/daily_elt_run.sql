-- uses: multi_source_extract, extracted_payments, extracted_contacts
WITH batches AS (
    SELECT source_name, _partition_date AS run_date, count(*) AS n,
           least(count(payment_id), count(amount), count(currency), count(status), count(created_at)) AS filled
    FROM extracted_payments GROUP BY ALL
    UNION ALL
    SELECT source_name, _partition_date, count(*), least(count(customer_id), count(email), count(created_at))
    FROM extracted_contacts GROUP BY ALL
), runs AS (
    SELECT run_date, bool_or(succeeded AND coalesce(20 * (n - filled) > n, true)) AS rejected,
           max(n) FILTER (source_name = 'payments') AS payments, max(n) FILTER (source_name = 'contacts') AS contacts
    FROM multi_source_extract LEFT JOIN batches USING (source_name, run_date)
    WHERE source_name IN ('payments', 'contacts')
    GROUP BY run_date
), loaded AS (
    SELECT runs.run_date, earlier.run_date AS _partition_date
    FROM runs JOIN runs AS earlier ON earlier.run_date <= runs.run_date AND NOT earlier.rejected
), payment_state AS (
    SELECT run_date, count(*) AS fact_rows, sum(amount - amount_refunded) AS net_revenue,
           bool_and(coalesce(
               lower(status) IN ('succeeded', 'pending', 'failed') AND amount >= 0 AND amount_refunded <= amount
               AND payment_id NOT NULL AND currency NOT NULL AND paid NOT NULL AND refunded NOT NULL
               AND created_at NOT NULL, false)) AS payments_pass
    FROM (FROM extracted_payments JOIN loaded USING (_partition_date)
          QUALIFY row_number() OVER (PARTITION BY run_date, payment_id
                                     ORDER BY _partition_date DESC, load_order DESC) = 1)
    GROUP BY run_date
), timed AS (
    SELECT * EXCLUDE (created_at, updated_at),
           try_cast(regexp_extract(COLUMNS('^(created_at|updated_at)$'),
               '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,9})?)Z$', 1)[:26] AS TIMESTAMP)
    FROM extracted_contacts
), contact_state AS (
    SELECT run_date, count(*) AS dim_customers,
           bool_and(customer_id NOT NULL AND email NOT NULL AND created_at NOT NULL
               AND coalesce(updated_at >= created_at, true)
               AND coalesce(lower(lifecycle_stage), 'other') IN ('subscriber', 'lead', 'marketingqualifiedlead',
                   'salesqualifiedlead', 'opportunity', 'customer', 'evangelist', 'other')) AS contacts_pass
    FROM (FROM timed JOIN loaded USING (_partition_date)
          QUALIFY row_number() OVER (PARTITION BY run_date, customer_id
                                     ORDER BY updated_at DESC NULLS LAST, _partition_date DESC, load_order DESC) = 1)
    GROUP BY run_date
), judged AS (
    SELECT *, CASE WHEN rejected THEN 'rejected' WHEN NOT payments_pass OR NOT contacts_pass THEN 'blocked'
                   ELSE 'published' END AS outcome
    FROM runs LEFT JOIN payment_state USING (run_date) LEFT JOIN contact_state USING (run_date)
)
SELECT run.run_date, run.outcome, if(run.rejected, 0, coalesce(run.payments, 0)) AS payments_loaded,
       if(run.rejected, 0, coalesce(run.contacts, 0)) AS contacts_loaded, coalesce(good.fact_rows, 0) AS fact_rows,
       coalesce(good.net_revenue, 0)::DECIMAL(28, 2) AS net_revenue, coalesce(good.dim_customers, 0) AS dim_customers
FROM judged AS run
LEFT JOIN judged AS good ON good.outcome = 'published' AND good.run_date <= run.run_date
QUALIFY row_number() OVER (PARTITION BY run.run_date ORDER BY good.run_date DESC) = 1

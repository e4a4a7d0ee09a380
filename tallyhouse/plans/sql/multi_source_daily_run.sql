-- uses: multi_source_extract, extracted_payments, extracted_contacts, custom_source_ingest
WITH batches AS (
    SELECT source_name, _partition_date AS run_date, count(*) AS n,
           least(count(payment_id), count(amount), count(currency), count(status), count(created_at)) AS filled
    FROM extracted_payments GROUP BY ALL
    UNION ALL
    SELECT source_name, _partition_date, count(*), least(count(customer_id), count(email), count(created_at))
    FROM extracted_contacts GROUP BY ALL
    UNION ALL
    SELECT source_name, _partition_date, count(*), count(*) FROM custom_source_ingest GROUP BY ALL
), runs AS (
    SELECT run_date, bool_or(succeeded AND coalesce(20 * (n - filled) > n, true)) AS rejected
    FROM multi_source_extract LEFT JOIN batches USING (source_name, run_date)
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
), ticket_state AS (
    SELECT run_date, bool_and(ticket_id NOT NULL) AS tickets_pass
    FROM custom_source_ingest JOIN loaded USING (_partition_date) GROUP BY run_date
), judged AS (
    SELECT run_date, fact_rows,
           CASE WHEN rejected THEN 'rejected'
                WHEN NOT payments_pass OR NOT contacts_pass OR NOT tickets_pass THEN 'blocked'
                ELSE 'published' END AS outcome
    FROM runs
    LEFT JOIN payment_state USING (run_date) LEFT JOIN contact_state USING (run_date)
    LEFT JOIN ticket_state USING (run_date)
), snapshots AS (
    SELECT run_date, dense_rank() OVER (ORDER BY run_date) AS number, customer_id,
           [lower(lifecycle_stage), lower(lead_status), lower(country), regexp_extract(
               lower(coalesce(acquisition_channel, '')),
               '^(organic_search|paid_search|social|email_marketing|direct_traffic|referrals)$')] AS state
    FROM extracted_contacts JOIN judged ON run_date = _partition_date AND outcome = 'published'
    QUALIFY row_number() OVER (PARTITION BY run_date, customer_id ORDER BY load_order DESC) = 1
), merged AS (
    SELECT now.run_date, count(*) - count(before.number) AS opened,
           lag(count(*), 1, 0) OVER (ORDER BY now.run_date) - count(before.number) AS closed
    FROM snapshots AS now
    LEFT JOIN snapshots AS before ON before.number = now.number - 1 AND before.customer_id = now.customer_id
                                 AND before.state IS NOT DISTINCT FROM now.state
    GROUP BY now.run_date
), growth AS (
    SELECT run_date, source_name || '_raw' AS table_name, n AS added, NULL AS closed
    FROM batches JOIN runs USING (run_date) WHERE NOT rejected
    UNION ALL
    SELECT run_date, 'revenue_fact', fact_rows - coalesce(lag(fact_rows) OVER (ORDER BY run_date), 0), NULL
    FROM judged WHERE outcome = 'published'
    UNION ALL
    SELECT run_date, 'customer_history', opened, closed FROM merged
)
SELECT run_date, table_name, outcome, coalesce(added, 0) AS rows_added,
       CASE WHEN table_name = 'customer_history' THEN coalesce(closed, 0) END AS rows_closed,
       sum(rows_added) OVER (PARTITION BY table_name ORDER BY run_date)::BIGINT AS table_rows
FROM judged
CROSS JOIN unnest(['payments_raw', 'contacts_raw', 'tickets_raw', 'revenue_fact', 'customer_history']) AS t(table_name)
LEFT JOIN growth USING (run_date, table_name)

-- uses: payment_loads, stage_contacts
WITH accepted AS (
    SELECT _loaded_at FROM payment_loads GROUP BY _loaded_at
    HAVING 20 * (count(*) - least(count(amount), count(currency), count(status), count(created_at))) <= count(*)
), payment AS (
    SELECT * FROM payment_loads SEMI JOIN accepted USING (_loaded_at)
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY _loaded_at DESC) = 1
)
SELECT md5(payment_id) AS revenue_key, payment_id, customer_id, email, acquisition_channel, country, lifecycle_stage,
       payment_date, currency, status, is_paid, is_refunded, amount, amount_refunded, net_revenue, mrr_contribution,
       payment.created_at, payment._partition_date
FROM payment LEFT JOIN stage_contacts USING (customer_id)

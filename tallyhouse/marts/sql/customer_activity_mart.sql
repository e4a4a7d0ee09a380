-- uses: stage_contacts, measured_payments, staged_orders, staged_web_events
SELECT customer_id, acquisition_channel, lifecycle_stage, paid.*, ordered.*, browsed.*
FROM stage_contacts AS c,
LATERAL (
    SELECT count(*) FILTER (status = 'succeeded') AS payment_count,
           coalesce(sum(net) FILTER (status = 'succeeded'), 0)::DECIMAL(28, 2) AS lifetime_value,
           max(payment_date) FILTER (status = 'succeeded') AS last_payment_date,
           count(*) FILTER (status = 'failed') AS failed_count
    FROM measured_payments WHERE customer_id = c.customer_id
) AS paid,
LATERAL (SELECT count(*) AS order_count FROM staged_orders WHERE customer_id = c.customer_id) AS ordered,
LATERAL (
    SELECT count(DISTINCT session_id) AS session_count, max(event_at) AS last_seen_at
    FROM staged_web_events WHERE customer_id = c.customer_id
) AS browsed

-- uses: cleaned_payments
WITH pending AS (
    SELECT payment_id, _loaded_at::DATE AS pending_on, amount FROM cleaned_payments WHERE status = 'pending'
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY _loaded_at) = 1
), settled AS (
    SELECT *, (SELECT min(_loaded_at)::DATE FROM cleaned_payments
               WHERE payment_id = pending.payment_id AND status IN ('succeeded', 'failed')
                 AND _loaded_at >= pending_on) AS settled_on,
           (SELECT max(_loaded_at)::DATE FROM cleaned_payments) AS today
    FROM pending
)
SELECT payment_id, pending_on, settled_on, (coalesce(settled_on, today) - pending_on)::INTEGER AS days_pending, amount
FROM settled
WHERE days_pending > 2

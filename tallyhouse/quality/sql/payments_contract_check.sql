-- uses: stage_payments
WITH failures AS (
    SELECT count(*) AS total_rows, unnest([
        ('not_null', 'payment_id', count(*) - count(payment_id)),
        ('not_null', 'amount', count(*) - count(amount)),
        ('not_null', 'amount_refunded', count(*) - count(amount_refunded)),
        ('not_null', 'currency', count(*) - count(currency)),
        ('not_null', 'status', count(*) - count(status)),
        ('not_null', 'is_paid', count(*) - count(is_paid)),
        ('not_null', 'is_refunded', count(*) - count(is_refunded)),
        ('not_null', 'created_at', count(*) - count(created_at)),
        ('unique', 'payment_id', count(*) FILTER (copies > 1)),
        ('accepted_values', 'status', count(*) FILTER (status NOT IN ('succeeded', 'pending', 'failed'))),
        ('amount_non_negative', 'amount', count(*) FILTER (amount < 0)),
        ('refund_not_exceeds_charge', 'amount_refunded', count(*) FILTER (amount_refunded > amount))
    ]) AS result
    FROM (SELECT *, count(*) OVER (PARTITION BY payment_id) AS copies FROM stage_payments)
)
SELECT result[1] AS check_name, result[2] AS column_name, result[3] AS failed_rows, total_rows, result[3] = 0 AS passed
FROM failures

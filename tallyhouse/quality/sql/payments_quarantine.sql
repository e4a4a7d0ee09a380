-- uses: stage_payments
SELECT payment_id, customer_id, amount, _partition_date, list_filter([
           if(amount IS NULL, 'null_amount', NULL), if(amount_refunded IS NULL, 'null_amount_refunded', NULL),
           if(currency IS NULL, 'null_currency', NULL), if(status IS NULL, 'null_status', NULL),
           if(is_paid IS NULL, 'null_paid', NULL), if(is_refunded IS NULL, 'null_refunded', NULL),
           if(created_at IS NULL, 'null_created_at', NULL),
           if(status NOT IN ('succeeded', 'pending', 'failed'), 'unknown_status', NULL),
           if(amount < 0, 'negative_amount', NULL), if(amount_refunded > amount, 'refund_exceeds_amount', NULL)
       ], lambda name: name IS NOT NULL) AS broken_rules
FROM stage_payments
WHERE len(broken_rules) > 0

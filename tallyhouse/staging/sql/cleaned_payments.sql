SELECT payment_id, customer_id, amount, amount_refunded, upper(currency) AS currency, lower(status) AS status,
       paid AS is_paid, refunded AS is_refunded, description, receipt_email, failure_code, failure_message,
       make_timestamp(created_at * 1000000) AS created_at, _partition_date,
       make_timestamp(epoch_us(_loaded_at)) AS _loaded_at
FROM payments_raw

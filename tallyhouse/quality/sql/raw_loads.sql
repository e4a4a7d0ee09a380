SELECT source_name, _partition_date AS run_date, make_timestamp(epoch_us(_loaded_at)) AS loaded_at FROM (
    SELECT 'payments' AS source_name, _partition_date, _loaded_at FROM payments_raw
    UNION ALL SELECT 'shop_orders', _partition_date, _loaded_at FROM shop_orders_raw
    UNION ALL SELECT 'web_events', _partition_date, _loaded_at FROM web_events_raw
    UNION ALL SELECT 'contacts', _partition_date, _loaded_at FROM contacts_raw
    UNION ALL SELECT 'email_events', _partition_date, _loaded_at FROM email_events_raw
    UNION ALL SELECT 'ad_spend', _partition_date, _loaded_at FROM ad_spend_raw
)

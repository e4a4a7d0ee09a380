-- uses: stage_payments, staged_orders, staged_web_events
WITH links(source_name, column_name, parent_table) AS (
    VALUES ('payments', 'customer_id', 'contacts_raw'), ('shop_orders', 'customer_id', 'contacts_raw'),
           ('shop_orders', 'payment_id', 'payments_raw'), ('web_events', 'customer_id', 'contacts_raw'),
           ('email_events', 'campaign_id', 'email_campaigns')
), used(source_name, column_name, id) AS (
    SELECT 'payments', 'customer_id', customer_id FROM stage_payments
    UNION ALL SELECT 'shop_orders', 'customer_id', customer_id FROM staged_orders
    UNION ALL SELECT 'shop_orders', 'payment_id', payment_id FROM staged_orders
    UNION ALL SELECT 'web_events', 'customer_id', customer_id FROM staged_web_events
    UNION ALL SELECT 'email_events', 'campaign_id', last(campaign_id ORDER BY _loaded_at)::VARCHAR
              FROM email_events_raw GROUP BY activity_id
), known(column_name, id) AS (
    SELECT 'customer_id', customer_id FROM contacts_raw
    UNION SELECT 'payment_id', payment_id FROM payments_raw
    UNION SELECT 'campaign_id', campaign_id::VARCHAR FROM email_campaigns
)
SELECT source_name, column_name, parent_table, count(used.id) AS linked_rows,
       count(used.id) - count(known.id) AS orphan_rows,
       count(DISTINCT used.id) - count(DISTINCT known.id) AS orphan_keys
FROM links LEFT JOIN used USING (source_name, column_name) LEFT JOIN known USING (column_name, id)
GROUP BY 1, 2, 3

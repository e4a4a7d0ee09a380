-- uses: measured_payments, stage_contacts
WITH holders AS (
    SELECT email, list(customer_id) AS ids FROM stage_contacts WHERE email <> '' GROUP BY email
)
SELECT payment_id,
       CASE WHEN c.customer_id IS NOT NULL THEN 'id' WHEN ids IS NULL THEN 'none' WHEN len(ids) = 1 THEN 'email'
            ELSE 'ambiguous' END AS match_type,
       CASE match_type WHEN 'id' THEN c.customer_id WHEN 'email' THEN ids[1] END AS contact_id, net_revenue
FROM measured_payments AS p
LEFT JOIN stage_contacts AS c ON c.customer_id = p.customer_id
LEFT JOIN holders
       ON holders.email = lower(regexp_replace(receipt_email, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'))

-- uses: measured_payments, contact_versions
SELECT payment_id, p.customer_id, p.created_at AS paid_at, net_revenue, version_at, lifecycle_stage,
       acquisition_channel, country
FROM measured_payments AS p
ASOF LEFT JOIN contact_versions AS v ON p.customer_id = v.customer_id AND p.created_at >= v.version_at

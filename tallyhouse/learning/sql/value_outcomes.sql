-- uses: revenue_known_before_june, active_months
SELECT DISTINCT customer_id, greatest(coalesce(june.net, 0), 0)::DECIMAL(28, 2) AS actual_value
FROM revenue_known_before_june
LEFT JOIN (FROM active_months WHERE payment_month = DATE '2025-06-01') AS june USING (customer_id)

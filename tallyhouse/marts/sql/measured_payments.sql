-- uses: payment_loads
SELECT *, coalesce(net_revenue, 0) AS net, date_trunc('month', payment_date)::DATE AS payment_month
FROM payment_loads
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY _loaded_at DESC) = 1

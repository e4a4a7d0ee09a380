-- uses: dated_revenue
SELECT unnest(generate_series(min(payment_month), max(payment_month), INTERVAL 1 MONTH))::DATE AS calendar_month
FROM dated_revenue

-- uses: dated_revenue
SELECT customer_id, payment_month, sum(net) AS net, min(payment_month) OVER (PARTITION BY customer_id) AS cohort_month
FROM dated_revenue
WHERE customer_id IS NOT NULL
GROUP BY customer_id, payment_month

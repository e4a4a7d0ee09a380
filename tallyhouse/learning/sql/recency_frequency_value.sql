-- uses: dated_revenue
SELECT customer_id, (DATE '2025-06-30' - max(payment_date))::INTEGER AS recency_days, count(*) AS payment_count,
       sum(net)::DECIMAL(28, 2) AS net_revenue
FROM dated_revenue
WHERE customer_id IS NOT NULL AND payment_date <= DATE '2025-06-30'
GROUP BY customer_id

-- uses: dated_revenue
SELECT payment_date, sum(net)::DECIMAL(28, 2) AS net_revenue
FROM dated_revenue
WHERE payment_date >= DATE '2025-05-31'
GROUP BY payment_date

-- uses: measured_payments
SELECT customer_id, sum(mrr_contribution)::DECIMAL(28, 2) AS total_mrr
FROM measured_payments
GROUP BY customer_id HAVING total_mrr < 0

SELECT customer_id
FROM customer_revenue
GROUP BY customer_id
HAVING count(*) > 1

WITH paid AS (
    SELECT customer_id, count(*) AS payment_count, sum(amount - amount_refunded) AS net_revenue
    FROM succeeded_payments
    GROUP BY customer_id
)
SELECT customer_id, owner_id, payment_count, net_revenue
FROM paid
JOIN stg_contacts USING (customer_id)

SELECT owner_id, count(*) AS customers, sum(net_revenue) AS net_revenue
FROM customer_revenue
GROUP BY owner_id

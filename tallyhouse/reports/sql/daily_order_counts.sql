-- uses: staged_orders
SELECT order_date, currency, count(*) AS order_count, count(*) FILTER (order_status = 'cancelled') AS cancelled_count,
       count(DISTINCT customer_id) AS customer_count, coalesce(sum(total_price), 0)::DECIMAL(28, 2) AS total_price,
       coalesce(sum(if(order_status = 'cancelled', 0, total_price)), 0)::DECIMAL(28, 2) AS kept_price
FROM staged_orders
GROUP BY order_date, currency

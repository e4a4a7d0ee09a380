-- uses: dated_revenue, staged_web_events
WITH touches AS (
    SELECT min(place) AS place, min(event_at) AS touched_at, arg_min(coalesce(channel, 'other'), place) AS channel,
           arg_min(customer_id, place) FILTER (customer_id IS NOT NULL) AS customer_id
    FROM staged_web_events
    WHERE session_id IS NOT NULL
    GROUP BY session_id
), pairs AS (
    SELECT coalesce(channel, 'unattributed') AS channel, net, count(*) OVER (PARTITION BY payment_id) AS touches,
           row_number() OVER (PARTITION BY payment_id ORDER BY place) AS number
    FROM dated_revenue AS p
    LEFT JOIN touches AS t
           ON t.customer_id = p.customer_id AND touched_at BETWEEN created_at - INTERVAL 30 DAY AND created_at
)
SELECT channel, sum(if(number = 1, net, 0))::DECIMAL(28, 2) AS first_touch_revenue,
       sum(if(number = touches, net, 0))::DECIMAL(28, 2) AS last_touch_revenue,
       fsum(net::DOUBLE / touches) AS linear_revenue
FROM pairs
GROUP BY channel

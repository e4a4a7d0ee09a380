-- uses: payment_loads
WITH views AS (
    SELECT * FROM payment_loads
    JOIN (VALUES (0), (2)) AS lookbacks(lookback) ON _partition_date - payment_date BETWEEN 0 AND lookback
    QUALIFY row_number() OVER (PARTITION BY lookback, payment_id ORDER BY _loaded_at DESC) = 1
)
SELECT payment_date, currency,
       count(*) FILTER (lookback = 0) AS reported_count,
       coalesce(sum(net_revenue) FILTER (lookback = 0), 0)::DECIMAL(28, 2) AS reported_net,
       count(*) FILTER (lookback = 2) AS restated_count,
       coalesce(sum(net_revenue) FILTER (lookback = 2), 0)::DECIMAL(28, 2) AS restated_net,
       (restated_net - reported_net)::DECIMAL(28, 2) AS adjustment
FROM views
WHERE status = 'succeeded'
GROUP BY payment_date, currency

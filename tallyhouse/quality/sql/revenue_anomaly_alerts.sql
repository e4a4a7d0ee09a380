-- uses: dated_revenue
WITH revenue AS (
    SELECT * FROM dated_revenue WHERE currency IS NOT NULL
), calendar AS (
    SELECT currency,
           unnest(generate_series(min(payment_date), (SELECT max(payment_date) FROM revenue), INTERVAL 1 DAY))::DATE
               AS payment_date
    FROM revenue GROUP BY currency
), series AS (
    SELECT currency, payment_date, coalesce(sum(net), 0)::DECIMAL(28, 2) AS net_revenue
    FROM calendar LEFT JOIN revenue USING (currency, payment_date)
    GROUP BY currency, payment_date
)
SELECT d.*, avg(b.net_revenue)::DOUBLE AS baseline_mean, stddev_samp(b.net_revenue) AS baseline_stddev,
       CASE WHEN count(DISTINCT b.net_revenue) > 1
            THEN (d.net_revenue - baseline_mean) / baseline_stddev END AS z_score,
       coalesce(z_score NOT BETWEEN -3 AND 3, false) AS is_anomaly
FROM series AS d
JOIN series AS b ON b.currency = d.currency AND d.payment_date - b.payment_date BETWEEN 1 AND 28
GROUP BY d.currency, d.payment_date, d.net_revenue
HAVING count(*) = 28

-- uses: dated_revenue
WITH rated AS (
    SELECT p.*, if(p.currency = 'USD', 1, r.usd_rate)::DECIMAL(18, 6) AS rate
    FROM dated_revenue AS p
    ASOF LEFT JOIN fx_rates AS r ON r.currency = p.currency AND p.payment_date >= r.rate_date
)
SELECT payment_date, currency, count(*) AS payment_count, sum(net)::DECIMAL(28, 2) AS net_revenue, rate AS usd_rate,
       sum(round(net::DECIMAL(20, 2) * rate, 2))::DECIMAL(28, 2) AS net_revenue_usd
FROM rated
GROUP BY payment_date, currency, rate

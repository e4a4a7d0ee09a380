-- uses: revenue_fact_build
SELECT payment_date, currency, acquisition_channel, count(*) AS payment_count,
       sum(amount)::DECIMAL(28, 2) AS gross_revenue, sum(net_revenue)::DECIMAL(28, 2) AS net_revenue,
       sum(mrr_contribution)::DECIMAL(28, 2) AS mrr
FROM revenue_fact_build
WHERE status = 'succeeded' AND payment_date >= DATE '2025-05-31'
GROUP BY payment_date, currency, acquisition_channel

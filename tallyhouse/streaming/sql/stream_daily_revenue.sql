-- uses: dated_revenue
SELECT payment_date, currency, count(*) AS payment_count, sum(net)::DECIMAL(28, 2) AS net_revenue,
       coalesce(sum(mrr_contribution), 0)::DECIMAL(28, 2) AS mrr
FROM dated_revenue
GROUP BY payment_date, currency

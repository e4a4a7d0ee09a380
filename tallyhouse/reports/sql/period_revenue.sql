-- uses: dated_revenue
SELECT currency, grouping(currency) = 1 AS all_currencies,
       coalesce(sum(net) FILTER (is_current), 0)::DECIMAL(28, 2) AS current_net,
       coalesce(sum(net) FILTER (NOT is_current), 0)::DECIMAL(28, 2) AS prior_net_revenue,
       if(prior_net_revenue = 0, 0, 100 * (current_net - prior_net_revenue) / prior_net_revenue)::DOUBLE AS change_pct,
       sum(mrr) FILTER (is_current)::DOUBLE / count(DISTINCT payment_date) FILTER (is_current) AS avg_daily_mrr,
       sum(mrr) FILTER (NOT is_current)::DOUBLE / count(DISTINCT payment_date) FILTER (NOT is_current)
           AS prior_avg_daily_mrr
FROM (SELECT *, payment_date >= DATE '2025-05-31' AS is_current, coalesce(mrr_contribution, 0) AS mrr
      FROM dated_revenue)
WHERE payment_date >= DATE '2025-05-01'
GROUP BY ROLLUP (currency)

-- uses: period_revenue
SELECT currency, current_net AS net_revenue, prior_net_revenue, change_pct, avg_daily_mrr, prior_avg_daily_mrr
FROM period_revenue
WHERE NOT all_currencies

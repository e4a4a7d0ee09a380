-- uses: valued_subscriptions
WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(started_at)), '2025-06-01', INTERVAL 1 MONTH)) AS month
    FROM valued_subscriptions
), active AS (
    SELECT * FROM months JOIN valued_subscriptions
    ON started_at < month + INTERVAL 1 MONTH AND (ended_at IS NULL OR ended_at >= month + INTERVAL 1 MONTH)
), monthly AS (
    SELECT months.month::DATE AS revenue_month, firsts.currency, count(active.month) AS active_subscriptions,
           count(active.month) - count(cents) AS unpriced_subscriptions,
           count(DISTINCT customer_id) AS active_customers,
           (coalesce(sum(cents), 0)::DECIMAL(28, 0) * 0.01)::DECIMAL(28, 2) AS mrr
    FROM (SELECT currency, min(month) AS first_month FROM active GROUP BY currency) AS firsts
    JOIN months ON months.month >= first_month
    LEFT JOIN active ON active.month = months.month AND active.currency IS NOT DISTINCT FROM firsts.currency
    GROUP BY 1, 2
)
SELECT *, (12 * mrr)::DECIMAL(28, 2) AS arr,
       (mrr - lag(mrr) OVER (PARTITION BY currency ORDER BY revenue_month))::DECIMAL(28, 2) AS mrr_change
FROM monthly

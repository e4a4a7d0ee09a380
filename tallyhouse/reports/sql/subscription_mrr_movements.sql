-- uses: valued_subscriptions
WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(started_at)), '2025-06-01', INTERVAL 1 MONTH)) AS month
    FROM valued_subscriptions
), held AS (
    SELECT currency, customer_id, month,
           coalesce(sum(cents) FILTER (ended_at IS NULL OR ended_at >= month + INTERVAL 1 MONTH), 0)::DECIMAL(28, 0)
               * 0.01 AS closing
    FROM months JOIN valued_subscriptions ON started_at < month + INTERVAL 1 MONTH
    WHERE customer_id IS NOT NULL AND currency IS NOT NULL
    GROUP BY currency, customer_id, month
), steps AS (
    SELECT *, coalesce(lag(closing) OVER so_far, 0) AS opening, closing = sum(closing) OVER so_far AS is_first
    FROM held
    WINDOW so_far AS (PARTITION BY currency, customer_id ORDER BY month)
    QUALIFY sum(closing) OVER (PARTITION BY currency ORDER BY month) > 0
)
SELECT month::DATE AS revenue_month, currency, sum(opening)::DECIMAL(28, 2) AS opening_mrr,
       sum(if(is_first, closing, 0))::DECIMAL(28, 2) AS new_mrr,
       sum(if(opening = 0 AND NOT is_first, closing, 0))::DECIMAL(28, 2) AS reactivation_mrr,
       sum(if(opening > 0, greatest(closing - opening, 0), 0))::DECIMAL(28, 2) AS expansion_mrr,
       sum(if(closing > 0, greatest(opening - closing, 0), 0))::DECIMAL(28, 2) AS contraction_mrr,
       sum(if(closing = 0, opening, 0))::DECIMAL(28, 2) AS churned_mrr,
       sum(closing)::DECIMAL(28, 2) AS closing_mrr
FROM steps
GROUP BY month, currency

-- uses: dated_revenue
WITH paying AS (
    SELECT customer_id, currency, payment_month AS revenue_month, sum(mrr_contribution) AS mrr
    FROM dated_revenue
    WHERE customer_id IS NOT NULL AND currency IS NOT NULL
    GROUP BY ALL HAVING mrr > 0
), steps AS (
    SELECT currency, revenue_month, coalesce(earlier.mrr, 0) AS opening, coalesce(paying.mrr, 0) AS closing,
           revenue_month = min(revenue_month) OVER (PARTITION BY customer_id, currency) AS is_first
    FROM paying
    FULL JOIN (SELECT * REPLACE ((revenue_month + INTERVAL 1 MONTH)::DATE AS revenue_month) FROM paying) AS earlier
        USING (customer_id, currency, revenue_month)
)
SELECT revenue_month, currency, sum(opening)::DECIMAL(28, 2) AS opening_mrr,
       sum(if(is_first, closing, 0))::DECIMAL(28, 2) AS new_mrr,
       sum(if(opening = 0 AND NOT is_first, closing, 0))::DECIMAL(28, 2) AS reactivation_mrr,
       sum(if(opening > 0, greatest(closing - opening, 0), 0))::DECIMAL(28, 2) AS expansion_mrr,
       sum(if(closing > 0, greatest(opening - closing, 0), 0))::DECIMAL(28, 2) AS contraction_mrr,
       sum(if(closing = 0, opening, 0))::DECIMAL(28, 2) AS churned_mrr,
       sum(closing)::DECIMAL(28, 2) AS closing_mrr
FROM steps
WHERE revenue_month <= (SELECT max(revenue_month) FROM paying)
GROUP BY revenue_month, currency

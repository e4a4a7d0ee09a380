-- uses: dated_revenue
WITH paying AS (
    SELECT customer_id, currency, payment_month, sum(mrr_contribution) AS mrr
    FROM dated_revenue
    WHERE customer_id IS NOT NULL AND currency IS NOT NULL
    GROUP BY ALL HAVING mrr > 0
)
SELECT (earlier.payment_month + INTERVAL 1 MONTH)::DATE AS revenue_month, earlier.currency,
       sum(earlier.mrr)::DECIMAL(28, 2) AS opening_mrr,
       sum(least(earlier.mrr, coalesce(later.mrr, 0)))::DOUBLE / opening_mrr AS gross_retention,
       sum(coalesce(later.mrr, 0))::DOUBLE / opening_mrr AS net_retention
FROM paying AS earlier
LEFT JOIN paying AS later ON later.customer_id = earlier.customer_id AND later.currency = earlier.currency
                         AND later.payment_month = earlier.payment_month + INTERVAL 1 MONTH
WHERE earlier.payment_month < (SELECT max(payment_month) FROM paying)
GROUP BY 1, 2

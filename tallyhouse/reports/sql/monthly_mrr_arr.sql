-- uses: dated_revenue, revenue_months
WITH series AS (
    SELECT calendar_month AS revenue_month, currency,
           (SELECT coalesce(sum(mrr_contribution), 0) FROM dated_revenue
            WHERE payment_month = calendar_month AND currency IS NOT DISTINCT FROM c.currency)::DECIMAL(28, 2) AS mrr
    FROM (SELECT currency, min(payment_month) AS first_month FROM dated_revenue GROUP BY currency) AS c
    JOIN revenue_months ON calendar_month >= first_month
)
SELECT *, (12 * mrr)::DECIMAL(28, 2) AS arr, (mrr - lag(mrr) OVER months)::DECIMAL(28, 2) AS mrr_change,
       100 * mrr_change::DOUBLE / nullif(lag(mrr) OVER months, 0) AS growth_pct
FROM series
WINDOW months AS (PARTITION BY currency ORDER BY revenue_month)

-- uses: payment_loads
WITH revisions AS (
    SELECT (_partition_date - payment_date)::INTEGER AS lag_days, row_number() OVER loads = 1 AS is_first
    FROM payment_loads
    WINDOW loads AS (PARTITION BY payment_id ORDER BY _loaded_at)
    QUALIFY is_first OR status IS DISTINCT FROM lag(status) OVER loads
         OR net_revenue IS DISTINCT FROM lag(net_revenue) OVER loads
)
SELECT lag_days, count(*) FILTER (is_first) AS arrivals, count(*) FILTER (NOT is_first) AS changes,
       sum(count(*)) OVER (ORDER BY lag_days) / sum(count(*)) OVER () AS covered_share
FROM revisions
WHERE lag_days IS NOT NULL
GROUP BY lag_days

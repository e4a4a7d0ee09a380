WITH latest AS (
    SELECT * FROM ad_spend_raw
    QUALIFY row_number() OVER (PARTITION BY spend_id ORDER BY _loaded_at DESC) = 1
)
SELECT date_trunc('month', spend_date)::DATE AS report_month, lower(channel) AS channel, sum(spend) AS spent
FROM latest
WHERE channel IS NOT NULL
GROUP BY 1, 2

WITH latest AS (
    SELECT campaign_id, lower(activity) AS activity,
           lower(regexp_replace(email, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS address
    FROM email_events_raw
    QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY _loaded_at DESC) = 1
), addressed AS (
    SELECT campaign_id, address, list(activity) AS did FROM latest WHERE address <> ''
    GROUP BY campaign_id, address HAVING 'sent' IN did
)
SELECT campaign_id, campaign_name, count(address) AS recipients, count(*) FILTER ('bounce' IN did) AS bounced,
       recipients - bounced AS delivered,
       count(*) FILTER ('open' IN did AND 'bounce' NOT IN did) AS opened,
       count(*) FILTER ('click' IN did AND 'bounce' NOT IN did) AS clicked,
       count(*) FILTER ('unsubscribe' IN did AND 'bounce' NOT IN did) AS unsubscribed,
       opened / nullif(delivered, 0) AS open_rate, clicked / nullif(delivered, 0) AS click_rate
FROM email_campaigns LEFT JOIN addressed USING (campaign_id)
GROUP BY campaign_id, campaign_name

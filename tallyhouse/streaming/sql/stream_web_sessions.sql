WITH marked AS (
    SELECT *, event_at - lag(event_at) OVER (PARTITION BY visitor_id ORDER BY event_at) > INTERVAL 30 MINUTE AS opens
    FROM (SELECT DISTINCT event_id, visitor_id, make_timestamp(epoch_us(event_at)) AS event_at, event_name
          FROM web_events_raw WHERE visitor_id IS NOT NULL)
)
SELECT visitor_id, min(event_at) AS started_at, max(event_at) AS ended_at, count(*) AS event_count,
       count(*) FILTER (event_name = 'purchase') AS purchases
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY visitor_id ORDER BY event_at) AS visit FROM marked)
GROUP BY visitor_id, visit

-- uses: staged_web_events
WITH paths AS (
    SELECT min(event_at)::DATE AS session_date, first(channel ORDER BY place) AS channel,
           string_agg(list_position(['view_item', 'add_to_cart', 'begin_checkout', 'purchase'], event_name)::VARCHAR,
                      '' ORDER BY place) AS steps
    FROM staged_web_events
    WHERE session_id IS NOT NULL
    GROUP BY session_id
)
SELECT session_date, channel, count(*) AS sessions, count(*) FILTER (steps LIKE '%1%') AS viewed,
       count(*) FILTER (steps LIKE '%1%2%') AS carted, count(*) FILTER (steps LIKE '%1%2%3%') AS checked_out,
       count(*) FILTER (steps LIKE '%1%2%3%4%') AS purchased, purchased / sessions AS conversion_rate
FROM paths
GROUP BY session_date, channel

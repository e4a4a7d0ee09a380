WITH latest AS (
    SELECT * REPLACE (lower(channel) AS channel, make_timestamp(epoch_us(event_at)) AS event_at)
    FROM web_events_raw
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY _loaded_at DESC) = 1
)
SELECT *, row_number() OVER (ORDER BY event_at, event_id) AS place FROM latest

-- uses: state_runs
WITH subscriptions AS (
    SELECT customer_id, lower(plan) AS plan, make_timestamp(epoch_us(started_at)) AS starts,
           make_timestamp(epoch_us(ended_at)) AS ends
    FROM (FROM subscriptions_raw QUALIFY row_number() OVER (PARTITION BY subscription_id ORDER BY _loaded_at DESC) = 1)
    WHERE customer_id NOT NULL AND plan NOT NULL AND started_at NOT NULL AND (ended_at IS NULL OR ended_at > started_at)
), instants AS (
    SELECT customer_id, unnest([starts, ends]) AS valid_from FROM subscriptions
    UNION SELECT customer_id, valid_from FROM state_runs
), states AS (
    SELECT i.customer_id,
           (SELECT coalesce(list_sort(list(DISTINCT plan)), []) FROM subscriptions AS s
            WHERE s.customer_id = i.customer_id AND starts <= i.valid_from AND (ends IS NULL OR ends > i.valid_from)
           ) AS plans,
           lifecycle_stage, lead_status, acquisition_channel, country, i.valid_from
    FROM instants AS i
    ASOF LEFT JOIN state_runs AS r ON r.customer_id = i.customer_id AND i.valid_from >= r.valid_from
    WHERE i.valid_from < TIMESTAMP '2025-07-01'
), changes AS (
    SELECT * FROM states
    QUALIFY [plans, [lifecycle_stage, lead_status, acquisition_channel, country]] IS DISTINCT FROM
            lag([plans, [lifecycle_stage, lead_status, acquisition_channel, country]])
                OVER (PARTITION BY customer_id ORDER BY valid_from)
)
SELECT *, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
       valid_to IS NULL AS is_current
FROM changes

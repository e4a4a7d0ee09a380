SELECT upper(currency) AS currency, customer_id, make_timestamp(epoch_us(started_at)) AS started_at,
       make_timestamp(epoch_us(ended_at)) AS ended_at,
       MAP {'day': 365, 'week': 52, 'month': 12, 'year': 1}[lower(billing_interval)] AS per_year,
       CASE WHEN price >= 0 AND interval_count >= 1
            THEN ((price::DECIMAL(30, 2) * 100)::HUGEINT * per_year + 6 * interval_count) // (12 * interval_count)
       END AS cents
FROM subscriptions_raw
QUALIFY row_number() OVER (PARTITION BY subscription_id ORDER BY _loaded_at DESC) = 1

-- uses: stage_contacts
WITH failures AS (
    SELECT count(*) AS total_rows, unnest([
        ('not_null', 'customer_id', count(*) - count(customer_id)),
        ('not_null', 'email', count(*) - count(email)),
        ('not_null', 'created_at', count(*) - count(created_at)),
        ('unique', 'customer_id', count(*) FILTER (copies > 1)),
        ('accepted_values', 'lifecycle_stage', count(*) FILTER (lifecycle_stage NOT IN (
            'subscriber', 'lead', 'marketingqualifiedlead', 'salesqualifiedlead', 'opportunity', 'customer',
            'evangelist', 'other'))),
        ('accepted_values', 'acquisition_channel', count(*) FILTER (acquisition_channel NOT IN (
            'organic_search', 'paid_search', 'social_media', 'email', 'direct', 'referral', 'other'))),
        ('updated_at_after_created_at', 'updated_at', count(*) FILTER (updated_at < created_at))
    ]) AS result
    FROM (SELECT *, count(*) OVER (PARTITION BY customer_id) AS copies FROM stage_contacts)
)
SELECT result[1] AS check_name, result[2] AS column_name, result[3] AS failed_rows, total_rows, result[3] = 0 AS passed
FROM failures

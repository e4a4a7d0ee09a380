-- uses: cleaned_contacts
WITH snapshots AS (
    SELECT * FROM cleaned_contacts
    QUALIFY row_number() OVER (PARTITION BY customer_id, _partition_date ORDER BY _loaded_at DESC) = 1
)
SELECT customer_id, lifecycle_stage, customer_id IN (
           SELECT customer_id FROM snapshots
           WHERE _partition_date = DATE '2025-06-30' AND lifecycle_stage IN ('customer', 'evangelist')
       ) AS converted
FROM snapshots
WHERE _partition_date = DATE '2025-04-30'
  AND lifecycle_stage IN ('subscriber', 'lead', 'marketingqualifiedlead', 'salesqualifiedlead', 'opportunity')

-- uses: cleaned_contacts
SELECT *, coalesce(updated_at, created_at) AS version_at
FROM cleaned_contacts
WHERE version_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id, version_at ORDER BY _loaded_at DESC) = 1

-- uses: cleaned_contacts
SELECT * FROM cleaned_contacts
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST, _loaded_at DESC) = 1

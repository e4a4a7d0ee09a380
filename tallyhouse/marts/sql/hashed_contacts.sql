-- uses: cleaned_contacts
SELECT *, md5(array_to_string(
              [coalesce(part, '_dbt_utils_surrogate_key_null_')
               FOR part IN [lifecycle_stage, lead_status, acquisition_channel, country]], '-')) AS attributes_hash
FROM cleaned_contacts

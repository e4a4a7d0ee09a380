-- uses: cleaned_contacts
SELECT lower(sent.acquisition_channel) AS source_code, count(DISTINCT sent.customer_id) AS contacts,
       min(sent._partition_date) AS first_seen_on, cleaned.acquisition_channel
FROM (SELECT DISTINCT * FROM contacts_raw) AS sent
JOIN cleaned_contacts AS cleaned
  ON cleaned.customer_id = sent.customer_id AND epoch_us(cleaned._loaded_at) = epoch_us(sent._loaded_at)
GROUP BY 1, 4

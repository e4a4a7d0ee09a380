-- uses: extracted_contacts
SELECT * EXCLUDE (load_order) FROM extracted_contacts

-- uses: extracted_payments
SELECT * EXCLUDE (load_order) FROM extracted_payments
